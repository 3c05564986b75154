"""Find benchmark items inside training documents.

The items are held in an inverted index whose terms are their five-word
shingles (an item with fewer words is one term), scored by BM25.  Every
document is cut into overlapping passages, each long enough to hold any item
whole, and each passage is a query.  Block-max WAND returns all items above a
score that no item with enough overlap can miss.  An item counts as leaked if
the passage holds at least :data:`OVERLAP` of the question's shingles and, where
the item has an answer, as much of the answer's.

Null and empty texts match nothing, and so do items without words.  An index
holds at most :data:`INDEX_ITEMS` items; larger benchmarks take several passes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from kestrel.llm import words
from kestrel.session import ship_code

SHINGLE_WORDS = 5
OVERLAP = 0.8
INDEX_ITEMS = 20_000
BLOCK = 64
K1, B = 1.2, 0.75


def _terms(text: str | None) -> tuple[np.ndarray, int, int]:
    """Distinct shingles of a text, words per shingle, and its length in words."""
    found, at = words.word_hashes(*words.buffer(pa.array([text or ""])))
    return words.shingle_sets(found, at, SHINGLE_WORDS)[0], min(len(found), SHINGLE_WORDS), len(found)


class ItemIndex:
    """BM25 index over item shingles with score bounds per block of postings."""

    def __init__(self, items: list[tuple[int, str | None, str | None]], overlap: float = OVERLAP):
        self.overlap = overlap
        self.items, sets = [], []
        self.longest, self.sizes = 1, set()
        for item, question, answer in items:
            asked, size, length = _terms(question)
            if not len(asked):
                continue
            answered, answer_size, answer_length = _terms(answer)
            self.items.append((item, asked, answered))
            sets.append(np.union1d(asked, answered))
            self.longest = max(self.longest, length + answer_length)
            self.sizes |= {size, answer_size} - {0}
        self.terms, self.postings = np.zeros(0, np.uint64), []
        if not sets:
            return
        lengths = np.array([len(s) for s in sets])
        owner, flat = np.repeat(np.arange(len(sets)), lengths), np.concatenate(sets)
        order = np.lexsort((owner, flat))
        owner, flat = owner[order], flat[order]
        self.terms, starts, holders = np.unique(flat, return_index=True, return_counts=True)
        idf = np.log1p((len(sets) - holders + 0.5) / (holders + 0.5))
        norm = (K1 + 1) / (1 + K1 * (1 - B + B * lengths / lengths.mean()))
        weight = np.repeat(idf, holders) * norm[owner]
        for start, count in zip(starts, holders):
            ids, w = owner[start : start + count].tolist(), weight[start : start + count]
            self.postings.append((ids, w.tolist(), np.maximum.reduceat(w, np.arange(0, count, BLOCK)).tolist(), float(w.max())))
        # The lowest score of an item of which just enough question shingles are found.
        least = []
        place = np.searchsorted(self.terms, np.concatenate([asked for _, asked, _ in self.items]))
        ends = np.cumsum([len(asked) for _, asked, _ in self.items])
        for k, (end, (_, asked, _)) in enumerate(zip(ends, self.items)):
            own = np.sort(idf[place[end - len(asked) : end]] * norm[k])
            least.append(own[: int(np.ceil(overlap * len(own)))].sum())
        self.threshold = min(least) * (1 - 1e-9)

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Items scoring at least the threshold for the given term numbers, by block-max WAND."""
        cursors = [[0, *self.postings[t]] for t in terms]  # place, items, weights, block bounds, list bound
        out = []
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]])
            bound, pivot = 0.0, None
            for k, c in enumerate(cursors):
                bound += c[4]
                if bound >= self.threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            item = cursors[pivot][1][cursors[pivot][0]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][1][cursors[pivot + 1][0]] == item:
                pivot += 1
            ahead = cursors[: pivot + 1]
            for c in ahead:
                c[0] = bisect_left(c[1], item, c[0])
            live = [c for c in ahead if c[0] < len(c[1])]
            if sum(c[3][c[0] // BLOCK] for c in live) >= self.threshold:
                score = sum(c[2][c[0]] for c in live if c[1][c[0]] == item)
                if score >= self.threshold:
                    out.append((item, score))
                target = item + 1
            else:
                # No item up to the nearest block end, or the next list's item, can reach the threshold.
                ends = [c[1][min((c[0] // BLOCK + 1) * BLOCK, len(c[1])) - 1] + 1 for c in live]
                later = [c[1][c[0]] for c in cursors[pivot + 1 :]]
                target = max(min(ends + later), item + 1)
            for c in live:
                c[0] = bisect_left(c[1], target, c[0])
            cursors = [c for c in cursors if c[0] < len(c[1])]
        return out

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[dict[int, tuple[float, float]]]:
        """Per row the items found in it, with their best score and overlap."""
        out: list[dict[int, tuple[float, float]]] = [{} for _ in range(len(offsets) - 1)]
        if not len(self.terms):
            return out
        hashes, at = words.word_hashes(data, offsets)
        rows, places, hits = [], [], []
        for size in self.sizes:
            grams, ends = words.runs(hashes, at, size)
            near = np.minimum(np.searchsorted(self.terms, grams), len(self.terms) - 1)
            hit = np.flatnonzero(self.terms[near] == grams)
            row = np.searchsorted(ends, hit, side="right") - 1
            rows.append(row)
            places.append(hit - ends[row])
            hits.append(near[hit])
        row, place, hit = map(np.concatenate, (rows, places, hits))
        # Passage p covers the words from p * longest on, twice as many as the longest item has.
        passage = place // self.longest
        row, passage, hit = np.tile(row, 2), np.concatenate([passage, passage - 1]), np.tile(hit, 2)
        chosen = np.unique(np.stack([row, passage, hit], 1)[passage >= 0], axis=0)
        if not len(chosen):
            return out
        starts = np.flatnonzero(np.r_[True, (np.diff(chosen[:, :2], axis=0) != 0).any(1)])
        for group in np.split(chosen, starts[1:]):
            terms = group[:, 2]
            present = self.terms[terms]
            for number, score in self.search(terms.tolist()):
                item, asked, answered = self.items[number]
                share = np.isin(asked, present).mean()
                if share >= self.overlap and (not len(answered) or np.isin(answered, present).mean() >= self.overlap):
                    found = out[group[0, 0]]
                    found[item] = max(found.get(item, (0.0, 0.0)), (score, float(share)))
        return out


def mark(docs: DataFrame, items: DataFrame, item: str = "item_id", question: str = "text", answer: str | None = None) -> DataFrame:
    """``docs`` with ``leaks``: the sorted ids of the benchmark items that each whole text holds."""
    ship_code()
    columns = [c for c in docs.columns if c != "leaks"]
    rows = items.where(F.col(item).isNotNull()).select(
        F.col(item).cast("long"), F.col(question).cast("string"), (F.col(answer) if answer else F.lit(None)).cast("string").alias("_answer")
    )
    passes = -(-rows.count() // INDEX_ITEMS)
    docs = docs.select(columns)
    parts = []
    for k in range(passes):
        # Hash classes vary a little in size around INDEX_ITEMS.
        own = rows if passes == 1 else rows.where(F.pmod(F.xxhash64(item, question), F.lit(passes)) == k)
        docs = _search(docs, ItemIndex([tuple(r) for r in own.collect()]), f"_leaks{k}")
        parts.append(f"_leaks{k}")
    found = F.array_sort(F.array_distinct(F.concat(*parts))) if parts else F.array().cast("array<long>")
    return docs.select(*columns, found.alias("leaks"))


def _search(docs: DataFrame, index: ItemIndex, column: str) -> DataFrame:
    at = docs.columns.index("text")
    names = [*docs.columns, column]

    def tasks(batches):
        for batch in batches:
            for part, data, offsets in words.pieces(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([sorted(x) for x in index.leaks(data, offsets)], pa.list_(pa.int64()))], names)

    return docs.mapInArrow(tasks, StructType([*docs.schema.fields, StructField(column, ArrayType(LongType()))]))
