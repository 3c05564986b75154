"""Toxicity scores from a sparse logistic regression over hashed words, word pairs and skip-grams.

The model is fitted with FTRL-proximal: every coordinate has its own learning
rate, and the L1 penalty leaves most weights at exactly zero.  The few others
travel to the tasks (at most ``2 ** BITS`` of them, whatever the corpus holds).

A document's features are the distinct n-grams of its whole text.  Null and
empty texts have none and get the score of the intercept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from kestrel.llm import words
from kestrel.session import ship_code

BITS = 20
PASSES = 6


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed index of every word, pair of neighbours, and pair with one word between."""
    hashes, at = words.word_hashes(data, offsets, words.NOT_ALPHANUMERIC)
    rows, found = [], []
    for grams, ends in ((hashes, at), words.runs(hashes, at, 2), words.runs(hashes, at, 2, gap=1)):
        rows.append(np.repeat(np.arange(len(offsets) - 1), np.diff(ends)))
        found.append((grams >> np.uint64(64 - BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(found)


class SparseLogit:
    """Logistic regression over sets of hashed features, fitted by FTRL-proximal."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.weights = np.zeros(1 << BITS, np.float32)
        self.intercept = 0.0
        self.tells_apart = False  # whether it has learned from texts of both kinds

    def fit(self, table: pa.Table, passes: int = PASSES) -> SparseLogit:
        """Learn from columns text and label (1: toxic)."""
        rows = []
        for batch in table.to_batches():
            for part, data, offsets in words.pieces(batch):
                row, index = features(data, offsets)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(1, len(part)))
                sets = map(np.unique, np.split(index[order], ends))
                rows += zip(sets, part.column("label").to_pylist())
        if not rows:
            return self
        self.tells_apart = len({label == 1 for _, label in rows}) == 2
        last = 1 << BITS  # the intercept's place
        z, n = np.zeros(last + 1), np.zeros(last + 1)
        for turn in range(passes):
            for k in np.random.default_rng(turn).permutation(len(rows)):
                index = np.append(rows[k][0], last)
                root = np.sqrt(n[index])
                w = self._weights(z[index], root)
                slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - float(rows[k][1] == 1)
                grown = n[index] + slope * slope
                z[index] += slope - (np.sqrt(grown) - root) / self.alpha * w
                n[index] = grown
        w = self._weights(z, np.sqrt(n))
        self.weights, self.intercept = w[:last].astype(np.float32), float(w[last])
        return self

    def shift(self, log_odds: float) -> None:
        """Add ``log_odds`` to those of every text."""
        self.intercept += log_odds

    def _weights(self, z: np.ndarray, root: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + root) / self.alpha + self.l2)

    def __getstate__(self):
        kept = np.flatnonzero(self.weights)
        return kept.astype(np.int32), self.weights[kept], self.intercept, self.tells_apart

    def __setstate__(self, state):
        kept, values, self.intercept, self.tells_apart = state
        self.weights = np.zeros(1 << BITS, np.float32)
        self.weights[kept] = values

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        row, index = features(data, offsets)
        told = self.weights[index] != 0
        pairs = np.unique((row[told] << BITS) | index[told])
        total = np.bincount(pairs >> BITS, self.weights[pairs & ((1 << BITS) - 1)], minlength=len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -30, 30)))


def score(docs: DataFrame, model, column: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each row's whole ``text``; an existing column of that name is replaced.

    ``model`` is anything with ``score(bytes, offsets)``.
    """
    ship_code()
    docs = docs.drop(column)
    at = docs.columns.index("text")

    def tasks(batches):
        for batch in batches:
            for part, data, offsets in words.pieces(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(data, offsets), pa.float64())], names)

    names = [*docs.columns, column]
    return docs.mapInArrow(tasks, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
