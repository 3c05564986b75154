"""Quality scores from gradient-boosted trees over statistics of the whole text.

Trees are grown on histograms: every statistic is cut into at most
:data:`BINS` ranges once, and a split is chosen from sums per range.  Fitted
trees are complete binary trees stored level by level in arrays, so a batch of
documents walks down all at once.  Null and empty texts have statistics of
zero and get a score like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kestrel.llm import words

BINS = 64
DEPTH = 4
TREES = 80

# Kinds of bytes that are counted; bytes in none of them are kind 0 (other punctuation).
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "|", "*#$%&", "<>{}[]()=/\\_"]
_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes.encode())] = _number
_KIND[128:] = len(KINDS) + 1


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of the kinds of bytes, lengths, and how often words and word triples repeat."""
    rows, kinds = len(offsets) - 1, len(KINDS) + 2
    size = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(rows) * kinds, size) + _KIND[data], minlength=rows * kinds).reshape(rows, kinds)
    hashes, at = words.word_hashes(data, offsets)
    n_words = np.diff(at)
    columns = [counts / np.maximum(size, 1)[:, None], np.log1p(size)[:, None], np.log1p(n_words)[:, None], (size / np.maximum(n_words, 1))[:, None]]
    for grams, ends in ((hashes, at), words.runs(hashes, at, 3)):
        total = np.diff(ends)
        owner = np.repeat(np.arange(rows), total)
        order = np.lexsort((grams, owner))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(grams[order]) != 0) | (np.diff(owner[order]) != 0)
        columns.append((np.bincount(owner[order][new], minlength=rows) / np.maximum(total, 1))[:, None])
    return np.hstack(columns)


class BoostedTrees:
    """Binary classifier: a sum of complete trees of :data:`DEPTH` levels on the log-odds scale."""

    def __init__(self, trees: int = TREES, rate: float = 0.1, smooth: float = 5.0):
        self.trees, self.rate, self.smooth = trees, rate, smooth
        self.start = 0.0
        self.feature = np.zeros((0, (1 << DEPTH) - 1), np.int64)
        self.cut = np.zeros((0, (1 << DEPTH) - 1))
        self.leaf = np.zeros((0, 1 << DEPTH))

    def fit(self, table: pa.Table) -> BoostedTrees:
        """Learn from columns text and label."""
        parts = [(statistics(data, offsets), np.array(part.column("label").to_pylist()) == 1) for batch in table.to_batches() for part, data, offsets in words.pieces(batch)]
        if parts:
            self.fit_rows(np.vstack([x for x, _ in parts]), np.concatenate([y for _, y in parts]).astype(float))
        return self

    def shift(self, log_odds: float) -> None:
        """Add ``log_odds`` to those of every text."""
        self.start += log_odds

    def fit_rows(self, x: np.ndarray, y: np.ndarray) -> None:
        cuts = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(y), self.start)
        grown = []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            feature, cut, leaf, place = self._grow(binned, cuts, y - p, p * (1 - p))
            grown.append((feature, cut, leaf))
            total += leaf[place]
        self.feature, self.cut, self.leaf = map(np.array, zip(*grown))

    def _grow(self, binned, cuts, slope, weight):
        """One tree: arrays of its splits and leaves, and the leaf of each row."""
        inner = (1 << DEPTH) - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(slope), np.int64)
        for level in range(DEPTH):
            first, width = (1 << level) - 1, 1 << level
            best = np.full(width, 1e-6)
            at = np.full(width, BINS)
            for f in range(binned.shape[1]):
                keys = (node - first) * BINS + binned[:, f]
                g = np.bincount(keys, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(keys, weight, width * BINS).reshape(width, BINS).cumsum(1)
                gain = g**2 / (h + self.smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smooth) - g[:, -1:] ** 2 / (h[:, -1:] + self.smooth)
                gain[:, len(cuts[f]) :] = 0
                top = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), top] > best):
                    best[k], at[k] = gain[k, top[k]], top[k]
                    feature[first + k], cut[first + k] = f, cuts[f][top[k]]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > at[node - first])
        place = node - inner
        leaf = self.rate * np.bincount(place, slope, 1 << DEPTH) / (np.bincount(place, weight, 1 << DEPTH) + self.smooth)
        return feature, cut, leaf, place

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        x = statistics(data, offsets)
        rows = np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))
