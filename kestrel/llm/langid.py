"""Language identification with a small convolutional network over bytes.

A text is cut into windows of :data:`WINDOW` bytes.  Each byte has a learned
vector; filters of several widths slide over them, the largest response of
each filter within the window is kept, and a softmax over the languages
follows.  A text's probabilities are the mean over all its windows, so the
whole text counts, in bounded memory.

A text that is null or has no letter gets the language ``und`` and score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from kestrel.llm import words
from kestrel.session import ship_code

WINDOW = 128
WIDTHS = (2, 3, 5)
FILTERS = 24
DIMENSIONS = 8
UNKNOWN = "und"


def window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of the rows' bytes starts, and its row; an empty row has one empty window."""
    count = np.maximum(-(-np.diff(offsets) // WINDOW), 1)
    row = np.repeat(np.arange(len(count)), count)
    return offsets[row] + WINDOW * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)), row


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The windows from ``start``, padded with zeros from ``end``, where their rows end."""
    at = start[:, None] + np.arange(WINDOW)
    if not len(data):
        return np.zeros(at.shape, np.uint8)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the rows' bytes and the row of each."""
    start, row = window_starts(offsets)
    return cut(data, start, offsets[row + 1]), row


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling and a softmax, trained with Adam."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, DIMENSIONS))}
        for width in WIDTHS:
            self.weights[f"filter{width}"] = rng.normal(0, (width * DIMENSIONS) ** -0.5, (width * DIMENSIONS, FILTERS))
            self.weights[f"bias{width}"] = np.zeros(FILTERS)
        self.weights["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        self.weights["out_bias"] = np.zeros(len(languages))
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _forward(self, x: np.ndarray):
        w = self.weights
        vectors = w["bytes"][x].reshape(len(x), -1)
        pooled, seen = [], []
        for width in WIDTHS:
            spans = np.lib.stride_tricks.sliding_window_view(vectors, width * DIMENSIONS, axis=1)[:, ::DIMENSIONS]
            response = spans.reshape(-1, width * DIMENSIONS) @ w[f"filter{width}"]
            response = response.reshape(len(x), -1, FILTERS)
            pooled.append(np.maximum(response.max(1) + w[f"bias{width}"], 0))
            seen.append((spans, response))
        pooled = np.hstack(pooled)
        logits = pooled @ w["out"] + w["out_bias"]
        p = np.exp(logits - logits.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True), pooled, seen

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.004) -> None:
        """Learn from windows ``x`` and the numbers ``y`` of their languages."""
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for turn in range(passes):
            order = np.random.default_rng(turn).permutation(len(x))
            for at in range(0, len(x), batch):
                chosen = order[at : at + batch]
                step += 1
                for name, g in self._slopes(x[chosen], y[chosen]).items():
                    mean[name] += 0.1 * (g - mean[name])
                    square[name] += 0.001 * (g * g - square[name])
                    scale = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    self.weights[name] -= scale * mean[name] / (np.sqrt(square[name]) + 1e-8)

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, pooled, seen = self._forward(x)
        p[np.arange(len(y)), y] -= 1
        p /= len(y)
        slopes = {"out": pooled.T @ p, "out_bias": p.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (p @ self.weights["out"].T) * (pooled > 0)
        rows = np.arange(len(x))[:, None]
        for k, (width, (spans, response)) in enumerate(zip(WIDTHS, seen)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            top = response.argmax(1)  # only the strongest place of each filter learns
            slopes[f"filter{width}"] = np.einsum("nfd,nf->df", spans[rows, top], own)
            slopes[f"bias{width}"] = own.sum(0)
            to_bytes = (own[:, :, None] * self.weights[f"filter{width}"].T).reshape(*own.shape, width, DIMENSIONS)
            np.add.at(slopes["bytes"], x[rows[:, :, None], top[:, :, None] + np.arange(width)], to_bytes)
        return slopes

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, step: int = 256) -> np.ndarray:
        """Mean probability of each language over each row's windows, of which ``step`` are held at a time."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        start, row = window_starts(offsets)
        for at in range(0, len(row), step):
            own = row[at : at + step]
            np.add.at(total, own, self._forward(cut(data, start[at : at + step], offsets[own + 1]))[0])
        return total / np.bincount(row, minlength=len(total))[:, None]


def train(table: pa.Table, per_text: int = 4) -> ByteNetwork | None:
    """A network fitted on columns text and label (the language); None without any row.

    Each training text gives at most ``per_text`` windows, spread over it.
    """
    languages = sorted(set(table.column("label").to_pylist()))
    if not languages:
        return None
    xs, ys = [], []
    for batch in table.to_batches():
        for part, data, offsets in words.pieces(batch):
            x, row = windows(data, offsets)
            label = np.array([languages.index(name) for name in part.column("label").to_pylist()])
            first = np.searchsorted(row, row)
            every = -(-np.bincount(row)[row] // per_text)
            kept = (np.arange(len(row)) - first) % every == 0
            xs.append(x[kept])
            ys.append(label[row[kept]])
    network = ByteNetwork(languages)
    network.fit(np.concatenate(xs), np.concatenate(ys))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language; columns of these names are replaced."""
    ship_code()
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")
    flag = "_has_letter"
    while flag in docs.columns:
        flag += "_"

    def tasks(batches):
        for batch in batches:
            for part, data, offsets in words.pieces(batch, at):
                letters = np.array(part.column(part.num_columns - 1).to_pylist(), bool)
                if network is None:
                    best, score = [UNKNOWN] * len(part), np.zeros(len(part))
                else:
                    p = network.probabilities(data, offsets)
                    best = [network.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), letters)]
                    score = np.clip(np.where(letters, p.max(1), 0), 0, 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(best, pa.string()), pa.array(score, pa.float64())], names)

    names = [*docs.columns, "lang_pred", "score"]
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.withColumn(flag, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(tasks, schema)
