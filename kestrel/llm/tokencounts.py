"""Token counts of whole texts without ever building their token ids.

1. Every text is cut into pre-tokens (see :mod:`kestrel.llm.stretches`) and
   becomes a table of how often it holds each one.
2. The tokenizer counts the pieces of each distinct pre-token once, however
   many texts it is in.
3. Both tables are joined, and a text's count is the sum over its pre-tokens.
   Frequent pre-tokens are joined without a shuffle.

Null and empty texts have no tokens.  A text of any length takes memory for
its pre-tokens only.  Rows with equal or null keys stay apart; ``docs`` should be a stored table, whose rows are numbered alike each time.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import batches_of
from kestrel.llm.counted import join_counted
from kestrel.llm.stretches import cut, windows
from kestrel.session import ship_code, workspace, write_and_reload

# Pre-tokens that a task hands on at a time.
ROWS = 50_000


def frequencies(texts: DataFrame) -> DataFrame:
    """``row``, ``word`` and ``n`` for each distinct pre-token of each text (columns row, text)."""
    ship_code()

    def out(rows, words, counts):
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(words, pa.string()), pa.array(counts, pa.int32())], ["row", "word", "n"])

    def tasks(batches):
        rows, words, counts = [], [], []
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter()
                for window in windows(text.as_py() or ""):
                    found.update(cut(window))
                rows += [row] * len(found)
                words += found.keys()
                counts += found.values()
                if len(rows) >= ROWS:
                    yield out(rows, words, counts)
                    rows, words, counts = [], [], []
        yield out(rows, words, counts)

    return texts.select("row", "text").mapInArrow(tasks, "row long, word string, n int")


def pieces(words: DataFrame, tokenizer: str) -> DataFrame:
    """``words`` (word, uses) with ``pieces``, how many tokens each word has.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Its special
    tokens count as one where a word holds them; none are added around it.
    """
    ship_code()

    def tasks(batches):
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            counts = [len(encoder.encode(word, add_special_tokens=False).ids) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], ["word", "uses", "pieces"])

    return words.select("word", "uses").mapInArrow(tasks, "word string, uses long, pieces long")


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes (UTF-8) and n_tokens of every row of ``docs``."""
    folder = workspace(docs.sparkSession, "token-counts")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), whole.alias("text"))
    found = frequencies(texts)
    with batches_of(docs.sparkSession):
        known = found.groupBy("word").agg(F.count("*").alias("uses"))
        known = write_and_reload(pieces(known, tokenizer), f"{folder}/pieces")
        counted = join_counted(found, known, "word").groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("tokens"))
        totals = write_and_reload(counted, f"{folder}/totals")
    facts = texts.select("row", "key", F.octet_length("text").cast("long").alias("n_bytes"))
    return facts.join(totals, "row", "left").select(F.col("key").alias(key), "n_bytes", F.coalesce("tokens", F.lit(0)).cast("long").alias("n_tokens"))
