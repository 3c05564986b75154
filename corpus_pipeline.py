"""From raw documents to tokens, in stages that each filter or change what the one before kept.

Every stage is stored as Parquet and read again before the next one starts.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, decontaminate, langid, neardup, queries, toxicity
from kestrel.llm.columns import filtered
from kestrel.session import read_table, workspace, write_and_reload

# Documents whose shingle sets overlap by so much of their union count as copies.
COPY_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any language: null texts and texts without letters.

    If no text has a known language to learn from, all texts with a letter stay.
    """
    model = queries.language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filtered(docs, ["text"], lambda rows: langid.identify(rows, model).where(F.col("lang_pred") != langid.UNKNOWN))


def not_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that score as toxic.

    All stay unless there are labelled texts of both kinds, toxic and not, to learn the difference from.
    """
    model = queries.toxicity_model(docs, read_table(spark, tables, "labels"))
    if not model.tells_apart:
        return docs
    return filtered(docs, ["text"], lambda rows: toxicity.score(rows, model).where(F.col("score") < queries.TOXIC_FROM))


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.deduplicate(docs, percent=COPY_PERCENT)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = read_table(spark, tables, "benchmark")
    return filtered(docs, ["text"], lambda rows: decontaminate.mark(rows, items).where(F.size("leaks") == 0))


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_texts(docs, queries.ranks())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables), f"{folder}/{name}")
    return docs
