"""Labelled samples and folds for the classifiers of this package."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that a model is fitted on, and the longest one taken: together they bound what the driver holds.
SAMPLE_ROWS = 6000
SAMPLE_CHARS = 20_000
# However many labels there are, each one gets so many texts, if it has them.
LABEL_ROWS = 100


class Sample(NamedTuple):
    """Result of :func:`sample`."""

    table: pa.Table  # columns text and label
    shares: dict  # of each label's distinct texts, the share that is in the table


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def usable(docs: DataFrame, *columns: str | Column, chars: int = SAMPLE_CHARS) -> DataFrame:
    """``columns`` of the rows that a model can be fitted on, with text_hash; null texts and those over ``chars`` characters are left out."""
    text = F.col("text").cast("string")
    return docs.where(F.length(text) <= chars).select(*columns, F.xxhash64(text).alias("text_hash"))


def even_quotas(counts: dict, rows: int, least: int) -> dict:
    """How many of each label's texts to take: ``rows`` shared out evenly, what small labels leave going to the others."""
    quotas, left = {}, rows
    for done, label in enumerate(sorted(counts, key=lambda label: (counts[label], str(label)))):
        quotas[label] = min(counts[label], max(least, left // (len(counts) - done)))
        left = max(0, left - quotas[label])
    return quotas


def sample(docs: DataFrame, known: DataFrame, rows: int = SAMPLE_ROWS) -> Sample:
    """About ``rows`` labelled texts of ``docs``, the same ones each time, for fitting a model.

    ``known`` has the text_hash (see :func:`usable`) and label of each text
    with a label.  A label's copies of a text count once.  Every label is in
    the sample, rare ones with all their texts; those of the others are drawn
    by hash.  Scoring has no such limits.
    """
    known = known.where(F.col("label").isNotNull()).distinct()
    counts = dict(known.groupBy("label").count().collect())
    quotas = even_quotas(counts, rows, LABEL_ROWS)
    drawn = docs.sparkSession.createDataFrame(
        [(label, quotas[label] / counts[label]) for label in counts], known.select("label", F.lit(0.0).alias("_share")).schema
    )
    # The upper 53 bits of a hash are a number from 0 to 1 that a double holds exactly.
    place = F.shiftrightunsigned(F.xxhash64("text_hash"), 11) / float(1 << 53)
    chosen = known.join(F.broadcast(drawn), "label").where(place < F.col("_share")).select("text_hash", "label")
    texts = usable(docs, F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "text_hash")
    table = texts.select("text", "label").distinct().toArrow().sort_by([("label", "ascending"), ("text", "ascending")])
    taken = {x["values"]: x["counts"] for x in pc.value_counts(table["label"]).to_pylist()}
    return Sample(table, {label: taken.get(label, 0) / counts[label] for label in counts})


def labelled(docs: DataFrame, labels: DataFrame, target: str, key: str = "doc_id") -> DataFrame:
    """text_hash and ``label`` of the texts of ``docs``: whether ``target`` is 1, the largest counting if a key has several."""
    known = labels.where(F.col(target).isNotNull()).groupBy(key).agg((F.max(target) == 1).cast("int").alias("label"))
    return usable(docs, key).join(known, key).select("text_hash", "label")
