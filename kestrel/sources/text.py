"""Text corpora stored as files: one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_index


def text_files(spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, path, text)``: each file under ``path`` read whole, numbered by path order.

    Each file is one row, read by one task; numbering ranks the paths alone
    (range-partitioned, see :func:`global_index`), so no document text moves for it.
    """
    docs = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias(text_col))
    ids = global_index(docs.select("path"), ["path"], name=id_col)
    return ids.join(docs, "path").select(id_col, "path", text_col)
