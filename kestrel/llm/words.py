"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A text column arrives in Python tasks as one byte buffer with row offsets.
The functions here find the words of all rows at once with NumPy and hash
them, so no Python object is made per word.  Words are runs of bytes other
than ASCII white space; A-Z count as a-z.

Memory stays bounded by :data:`PIECE_BYTES`: callers take a column apart with
:func:`pieces`, and a single longer text is hashed in parts cut at white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits: with these gaps, words have no punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


class _Tables(dict):
    """Tables that each process makes for itself: copies sent to workers are empty."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte, and powers of the base and of its inverse up to ``n``."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * PIECE_BYTES)
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
        _powers["bytes"] = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]
    return _powers["bytes"], _powers["up"], _powers["down"]


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row offsets into them; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: str | int = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of ``batch`` with about :data:`PIECE_BYTES` of text each, with their bytes and offsets.

    A longer text makes a slice of its own.
    """
    data, offsets = buffer(batch.column(text))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the offsets of the rows' words in that list.

    ``gap`` says for each byte value whether it separates words.
    """
    parts, at = [], 0
    counts = np.zeros(len(offsets) - 1, np.int64)
    while at < len(data):
        end = min(at + PIECE_BYTES * 3 // 2, len(data))
        if end < len(data):
            gaps = np.flatnonzero(gap[data[at:end]])
            # A single word longer than a part is hashed whole.
            while not len(gaps) and end < len(data):
                end = min(2 * end - at, len(data))
                gaps = np.flatnonzero(gap[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) and end < len(data) else end
        starts, hashes = _hash_part(data[at:end], offsets[(offsets > at) & (offsets < end)] - at, gap)
        rows = np.searchsorted(offsets, starts + at, side="right") - 1
        counts += np.bincount(rows, minlength=len(counts))
        parts.append(hashes)
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.concatenate([[0], np.cumsum(counts)])


def _hash_part(data: np.ndarray, breaks: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``; words also end at ``breaks``."""
    values, up, down = _tables(len(data) + 1)
    word = ~gap[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[breaks] = word[breaks]
    last[breaks - 1] = word[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs(words: np.ndarray, offsets: np.ndarray, n: int, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within a row, and the row offsets in that list.

    ``gap`` words are skipped after the first word of each run (skip-grams).
    """
    span = n + gap
    lengths = np.maximum(np.diff(offsets) - span + 1, 0)
    out = np.concatenate([[0], np.cumsum(lengths)])
    starts = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], lengths)
    total = np.zeros(len(starts), np.uint64)
    for k in range(n):
        factor = np.uint64(pow(_BASE, k + 1 + 16 * gap, 1 << 64))
        total += words[starts + k + (gap if k else 0)] * factor
    return mix(total), out


def shingle_sets(words: np.ndarray, offsets: np.ndarray, n: int = 5) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``n``-word shingles.

    A row with fewer than ``n`` words has its whole sequence as one shingle, a
    row without words the empty set.
    """
    hashes, at = runs(words, offsets, n)
    sets = []
    for row in range(len(offsets) - 1):
        if at[row + 1] > at[row]:
            sets.append(np.unique(hashes[at[row] : at[row + 1]]))
            continue
        short = words[offsets[row] : offsets[row + 1]]
        sets.append(runs(short, np.array([0, len(short)]), len(short))[0] if len(short) else np.zeros(0, np.uint64))
    return sets
