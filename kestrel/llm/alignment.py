"""How the tokens of two tokenizers lie over each other in the same texts.

A byte-level BPE tokenizer (A) reads a space and the text; a piece tokenizer
(B) reads the text and puts a space before it itself.  Both cover the same
bytes, so every token is a byte range:

- Where tokens of both end together, the text is cut into groups.
- A token of A and one of B whose ranges overlap are linked.

Texts are shuffled by their whole content, so that each distinct one is
tokenised and aligned once, however many documents have it.  How often a pair of
ids is linked in the corpus weights each text by its copies.  The measures
of a text then go back to all its documents.

A text that is null or empty, or whose tokens of either kind do not give its
bytes back, has no tokens: all its measures are zero.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import batches_of
from kestrel.llm.counted import join_counted
from kestrel.llm.stretches import cut, windows
from kestrel.session import ship_code, workspace, write_and_reload

# Stretches of text that are looked up together, and how many a task remembers; its memory is emptied when full.
BLOCK = 20_000
REMEMBERED = 100_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
SPACE = "▁"


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for those from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligned(NamedTuple):
    """Alignment of some stretches, each of which has an entry or a range of links."""

    links: np.ndarray  # a << 32 | b of each link
    ends: np.ndarray  # where each stretch's links end
    groups: list[str]  # each group of a stretch has ";" at its end
    counts: np.ndarray  # tokens of A, tokens of B and groups of each stretch
    same: np.ndarray  # whether both tokenizers give the stretch back

    def joined(self, other: Aligned) -> Aligned:
        start = self.ends[-1] if len(self.ends) else 0
        later = other._replace(ends=other.ends + start)
        return Aligned(*(x + y if isinstance(x, list) else np.concatenate([x, y]) for x, y in zip(self, later)))


NONE = Aligned(np.zeros(0, np.int64), np.zeros(0, np.int64), [], np.zeros((0, 3), np.int64), np.zeros(0, bool))


class Aligner:
    """Tokenises stretches of text twice and aligns the tokens by their byte ranges."""

    def __init__(self, tokenizer: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.space = self.b.piece_to_id(SPACE)
        byte_of = byte_characters()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte_of.get(c, 63) for c in name) for name in names]
        of_b = range(self.b.get_piece_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in of_b]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes)]
        # Each id as text, followed by another id of its kind or by the end of the kind's part.
        self.names = [np.array([f"{i}{end}" for i in range(len(table)) for end in ends], object) for table, ends in ((self.a_bytes, ",|"), (self.b_bytes, ",;"))]

        self.places: dict[str, int] = {}
        self.known = NONE

    def look_up(self, stretches: list[str]) -> dict[str, int]:
        """Places of ``stretches`` (each starts with a space) in ``known``; new ones are aligned first."""
        new = [s for s in dict.fromkeys(stretches) if s not in self.places]
        if len(self.places) + len(new) > REMEMBERED:
            self.places, self.known = {}, NONE
            new = list(dict.fromkeys(stretches))
        # White space at a stretch's end would merge with the next stretch's.
        solid = [s for s in new if not s[-1].isspace()]
        for part, tokenise in ((solid, self._together), ([s for s in new if s[-1].isspace()], self._one_by_one)):
            if part:
                self.places.update(zip(part, range(len(self.places), len(self.places) + len(part))))
                self.known = self.known.joined(self._align(*tokenise(part)))
        return self.places

    def _together(self, stretches: list[str]) -> tuple:
        """Tokens of A and of B, the stretches' lengths in bytes, and whether the tokens give each one back."""
        text = "".join(stretches)
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:])
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return self._one_by_one(stretches)
        return np.array(a), np.array(b), np.array([len(s.encode()) for s in stretches]), np.ones(len(stretches), bool)

    def _one_by_one(self, stretches: list[str]) -> tuple:
        """Like :meth:`_together`; a stretch that does not come back has no tokens and no length."""
        a, b, sizes = [], [], []
        for s in stretches:
            ids, pieces, data = self.a.encode(s, add_special_tokens=False).ids, self.b.encode(s[1:]) or [self.space], s.encode()
            good = b"".join(map(self.a_bytes.__getitem__, ids)) == data == b"".join(map(self.b_bytes.__getitem__, pieces))
            a += ids if good else []
            b += pieces if good else []
            sizes.append(len(data) if good else 0)
        return np.array(a, np.int64), np.array(b, np.int64), np.array(sizes), np.array(sizes) > 0

    def _align(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, same: np.ndarray) -> Aligned:
        after = np.cumsum(sizes)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        up_to = lambda ends: np.searchsorted(ends, after, side="right")

        # Between two neighbouring ends, one token of A lies over one token of B.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)

        # In each group, the tokens of A come before those of B.
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        names = np.concatenate([self.names[0][2 * a + (shared[group_a] == ends_a)], self.names[1][2 * b + (shared[group_b] == ends_b)]])
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names, stops = names[order].tolist(), (up_to(ends_a) + up_to(ends_b)).tolist()
        groups = ["".join(names[start:stop]) for start, stop in zip([0, *stops], stops)]
        counts = np.diff(np.stack([up_to(ends_a), up_to(ends_b), up_to(shared)], 1), axis=0, prepend=0)
        return Aligned(links, up_to(ends), groups, counts, same)


class _Text:
    """What is known of one text while its stretches come in."""

    def __init__(self):
        self.counts = np.zeros(3, np.int64)
        self.links: list[np.ndarray] = []
        self.digest = hashlib.sha256()
        self.started = False
        self.same = True

    def add(self, aligned: Aligned, at: np.ndarray) -> None:
        """Add stretches number ``at`` of ``aligned``, in this order."""
        self.same = self.same and bool(aligned.same[at].all())
        if not self.same:
            return
        self.counts += aligned.counts[at].sum(0)
        starts = np.where(at > 0, aligned.ends[at - 1], 0)
        lengths = aligned.ends[at] - starts
        offsets = np.cumsum(lengths) - lengths
        self.links.append(aligned.links[np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)])
        groups = "".join(map(aligned.groups.__getitem__, at.tolist()))[:-1]
        self.digest.update((";" if self.started else "").encode() + groups.encode())
        self.started = True
        if len(self.links) > 16:
            self.links = [np.concatenate(self.links)]

    def row(self) -> tuple:
        """n_a, n_b, n_groups, digest of the groups, and the distinct links with their numbers."""
        if not self.same or not self.started:
            return 0, 0, 0, "", [], []
        pairs, times = np.unique(np.concatenate(self.links), return_counts=True)
        return *self.counts.tolist(), self.digest.hexdigest(), pairs, times


def _measured(aligner: Aligner, texts: list[str]) -> list[tuple]:
    """:meth:`_Text.row` of each text; stretches that come again are not aligned again."""
    done, waiting, size = [], [], 0

    def flush():
        places = aligner.look_up([s for _, part in waiting for s in part])
        for text, part in waiting:
            text.add(aligner.known, np.fromiter(map(places.__getitem__, part), np.int64, len(part)))

    for text in texts:
        state = _Text()
        done.append(state)
        for window in windows(" " + text if text else ""):
            part = cut(window)
            waiting.append((state, part))
            size += len(part)
            if size >= BLOCK:
                flush()
                waiting, size = [], 0
    if waiting:
        flush()
    return [state.row() for state in done]


def align_texts(texts: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """Align each row of ``texts`` (digest, copies, text): its measures, and its linked pairs of ids with their numbers."""
    ship_code()
    names = ["digest", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
    types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32())]

    def tasks(batches):
        aligner = Aligner(tokenizer, pieces)
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                rows = _measured(aligner, part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    schema = "digest binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>"
    return texts.select("digest", "copies", "text").mapInArrow(tasks, schema)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, how often it is linked in the corpus (total), whether no pair of its B id is linked more often (best), and uses."""
    pairs = aligned.select("copies", F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    totals = pairs.agg(F.sum(F.col("times") * F.col("copies")).alias("total"), F.count("*").alias("uses"))
    # A B id has at most as many pairs as tokenizer A has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return totals.withColumn("best", F.col("total") == F.max("total").over(of_b))


def align_documents(docs: DataFrame, tokenizer: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the measures and groups_sha256 of every row of ``docs``.

    n_a and n_b count tokens, n_groups groups and n_links links.  n_best
    counts the links whose pair is the most frequent one of its B id in the corpus,
    and count_sum adds up the corpus counts of all links.  groups_sha256 is the
    digest of the groups as ``a1,a2|b1;a3|b2,b3``, '' without tokens.
    """
    folder = workspace(docs.sparkSession, "token-alignment")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = align_texts(distinct.select(_digest(F.col("text")).alias("digest"), "copies", "text"), tokenizer, pieces)
    with batches_of(docs.sparkSession):
        aligned.write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = docs.sparkSession.read.parquet(f"{folder}/texts")
    pairs = write_and_reload(pair_counts(aligned), f"{folder}/pairs")

    used = aligned.select("digest", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = join_counted(used, pairs, "pair").groupBy("digest").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"),
    )
    measured = aligned.drop("pairs", "times").join(sums, "digest", "left").fillna(0, MEASURES)
    measured = write_and_reload(measured, f"{folder}/measures")

    keyed = rows.where("text != ''").select("key", _digest(F.col("text")).alias("digest"))
    found = join_counted(keyed, measured, "digest", uses="copies")
    zeros = [F.lit(0).cast("long").alias(name) for name in MEASURES]
    empty = rows.where("text = ''").select(F.col("key").alias(key), *zeros, F.lit("").alias("groups_sha256"))
    return found.select(F.col("key").alias(key), *MEASURES, "groups_sha256").unionByName(empty)
