"""Byte-level BPE encoding and decoding with the ranks of a published tokenizer.

Each pre-token (a match of the tokenizer's split pattern) is looked up in two
tiers.  A minimal perfect hash over the vocabulary resolves those that are one
token already: a hash picks a bucket, the bucket's stored displacement picks
the slot, and the slot's bytes are compared, so a stranger is never taken for
a member.  The others start as a linked list of single bytes, and a heap hands
out the adjacent pair of lowest rank until no pair is in the vocabulary.

Texts are encoded whole, row by row, inside Arrow tasks.  Null text counts as
empty and has no ids.  The vocabulary has a fixed size (tens of thousands of
entries, about a megabyte), so it travels to every task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import ship_code

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens a task remembers; the memory is emptied when full.
REMEMBERED = 400_000
# A text is split in stretches of about so many characters, to bound the tokens held at once.
STRETCH_CHARS = 1 << 20


class PerfectHash:
    """Minimal perfect hash of byte strings: ``find`` gives a member's value, or None."""

    def __init__(self, values: dict[bytes, int]):
        n = len(values)
        self.size = n
        self.buckets = max(1, n // 3)
        members: list[list[tuple[bytes, int]]] = [[] for _ in range(self.buckets)]
        for key in values:
            h = hash_bytes(key)
            members[h % self.buckets].append((key, h))
        self.shifts = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        # Full buckets first, while most slots are free.  Single keys take the free slots in the end.
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            group = members[bucket]
            if len(group) == 1:
                break
            shift = 0
            while True:
                slots = {slot(h, shift, n) for _, h in group}
                if len(slots) == len(group) and all(self.keys[s] is None for s in slots):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for key, h in group:
                at = slot(h, shift, n)
                self.keys[at], self.values[at] = key, values[key]
        free = (at for at, key in enumerate(self.keys) if key is None)
        for bucket, group in enumerate(members):
            if len(group) == 1:
                at = next(free)
                self.shifts[bucket] = -1 - at
                self.keys[at], self.values[at] = group[0][0], values[group[0][0]]

    def find(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = hash_bytes(key)
        at = slot(h, self.shifts[h % self.buckets], self.size)
        return self.values[at] if self.keys[at] == key else None


def hash_bytes(key: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little")


def slot(h: int, shift: int, n: int) -> int:
    """Slot of a key with hash ``h``: a negative ``shift`` names it, another one scrambles the hash."""
    if shift < 0:
        return -1 - shift
    return (((h ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 20) % n


class BytePairEncoder:
    """Encodes text to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.whole = PerfectHash(ranks)
        self.pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.pieces[rank] = token
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is not one token: lowest rank first, leftmost first among equals."""
        ranks = self.ranks
        n = len(word)
        parts = [word[i : i + 1] for i in range(n)]
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(word[i : i + 2])
            if rank is not None:
                heap.append((rank, i, 2))
        heapify(heap)
        while heap:
            rank, i, length = heappop(heap)
            left = parts[i]
            j = after[i]
            # Skip pairs of which one side was merged since.
            if not left or j >= n or len(left) + len(parts[j]) != length:
                continue
            joined = left + parts[j]
            if ranks.get(joined) != rank:
                continue
            parts[i], parts[j] = joined, b""
            j = after[i] = after[j]
            if j < n:
                before[j] = i
                rank = ranks.get(joined + parts[j])
                if rank is not None:
                    heappush(heap, (rank, i, length + len(parts[j])))
            h = before[i]
            if h >= 0:
                rank = ranks.get(parts[h] + joined)
                if rank is not None:
                    heappush(heap, (rank, h, len(parts[h]) + length))
        return [ranks[part] for part in parts if part]

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode("utf-8", "surrogatepass")
        whole = self.whole.find(data)
        return (whole,) if whole is not None else tuple(self.merge(data))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        known, out = self.known, []
        for words in self._split(text):
            for word in words:
                ids = known.get(word)
                if ids is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    ids = known[word] = self.encode_word(word)
                out += ids
        return np.array(out, "<u4")

    def _split(self, text: str) -> Iterator[list[str]]:
        """Pre-tokens in order, in lists of bounded length."""
        if len(text) <= STRETCH_CHARS:
            yield regex.findall(self.pattern, text)
            return
        words = []
        for match in regex.finditer(self.pattern, text):
            words.append(match[0])
            if len(words) == STRETCH_CHARS // 4:
                yield words
                words = []
        yield words

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: per line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the token ids (array of int, in ``ids``) of each row's whole text."""
    return _run(docs, ranks, text, key, "ids array<int>", _ids)


def token_digests(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Round trip of every text: token count, digest of the ids, digest of the bytes decoded from them.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256``.
    """
    return _run(docs, ranks, text, key, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)


def _ids(encoder: BytePairEncoder, texts: list[str | None]) -> list[pa.Array]:
    return [pa.array([encoder.encode(text or "").astype(np.int32) for text in texts], pa.list_(pa.int32()))]


def _digests(encoder: BytePairEncoder, texts: list[str | None]) -> list[pa.Array]:
    rows = []
    for text in texts:
        ids = encoder.encode(text or "")
        rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
    counts, of_ids, decoded = zip(*rows)
    return [pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(decoded)]


def _run(docs, ranks, text, key, fields, compute) -> DataFrame:
    ship_code()
    encoder = BytePairEncoder(ranks)
    rows = 64

    def tasks(batches):
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), *compute(encoder, part.column(1).to_pylist())], names)

    chosen = docs.select(F.col(key), F.col(text).cast("string").alias("_text"))
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {fields}"
    names = [key, *(field.split()[0] for field in fields.split(", "))]
    return chosen.mapInArrow(tasks, schema)
