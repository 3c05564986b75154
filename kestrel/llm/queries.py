"""Jobs over the tables documents, labels, embeddings, pages and benchmark.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import alignment, bpe, decontaminate, langid, learn, neardup, quality, sharding, tokencounts, topk, toxicity, warc
from kestrel.session import read_table, workspace

TOXIC_FROM = 0.3
GOOD_FROM = 0.7
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTED_TOKENIZER = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
SHARDS = 8


def _learned(docs: DataFrame, labels: DataFrame, target: str, model):
    """``model`` fitted on the labelled texts outside the held-out quarter.

    Rare labels have a larger share in the sample than in the table, which the
    model's starting value is corrected for.
    """
    table, shares = learn.sample(docs, learn.labelled(docs, labels.where(learn.fold("doc_id", 4) != 2), target))
    model.fit(table)
    if shares.get(0) and shares.get(1):
        model.shift(math.log(shares[0] / shares[1]))
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SparseLogit:
    return _learned(docs, labels, "toxic", toxicity.SparseLogit())


def language_model(docs: DataFrame) -> langid.ByteNetwork | None:
    """A network fitted on the texts with a known language outside the held-out third.

    Its sample holds rare languages as often as common ones where it can, and
    this is not corrected for: a text's language shall hang on the text, not
    on how many others there are.
    """
    known = docs.where((learn.fold("doc_id", 3) != 1) & F.col("lang").isNotNull())
    return langid.train(learn.sample(known, learn.usable(known, F.col("lang").alias("label"))).table)


def _scores(docs: DataFrame, model, least: float) -> DataFrame:
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    held_out = (learn.fold("doc_id", 4) == 2).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, and whether it is toxic."""
    docs = read_table(spark, tables, "documents")
    return _scores(docs, toxicity_model(docs, read_table(spark, tables, "labels")), TOXIC_FROM)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, and whether it is good."""
    docs = read_table(spark, tables, "documents")
    return _scores(docs, _learned(docs, read_table(spark, tables, "labels"), "quality", quality.BoostedTrees()), GOOD_FROM)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, tables, "documents")
    found = langid.identify(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", (learn.fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one to keep."""
    return neardup.memberships(read_table(spark, tables, "documents"))


def ranks(tokenizers: str | None = None) -> dict[bytes, int]:
    """Token ranks from the folder ``tokenizers`` (default: environment variable TOKENIZER_DIR)."""
    return bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def tokenizer_file(name: str, tokenizers: str | None = None) -> bytes:
    """A file of the folder ``tokenizers`` (default: environment variable TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and whether it is over the limit of a model's context."""
    found = tokencounts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file(COUNTED_TOKENIZER).decode())
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer lie over each other in every document."""
    docs = read_table(spark, tables, "documents")
    return alignment.align_documents(docs, tokenizer_file(COUNTED_TOKENIZER).decode(), tokenizer_file(PIECES_FILE))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    return bpe.token_digests(read_table(spark, tables, "documents"), ranks())


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    marked = decontaminate.mark(docs, read_table(spark, tables, "benchmark"))
    return marked.select("doc_id", F.explode("leaks").alias("item_id"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best-scoring neighbours of every fiftieth vector, by whole-number inner product."""
    rows = read_table(spark, tables, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(finite).select("vec_id", vector.alias("vector"))
    return topk.nearest(rows, F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archive back, and list its records."""
    folder = workspace(spark, "page-archive")
    warc.write(read_table(spark, tables, "pages"), folder)
    found = warc.summary(spark, folder)
    return found.withColumnRenamed("key", "page_id").withColumn("refers_to", F.col("refers_to").cast("long"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document into its shard, and list what the shards hold."""
    written = sharding.write(read_table(spark, tables, "documents"), SHARDS, workspace(spark, "document-shards"))
    placed = sharding.manifest(written, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
