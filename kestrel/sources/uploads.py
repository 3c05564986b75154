"""Uploaded files as a table: ``(image_id, path, modified_at, length, content)``.

Spark's binary file source reads each file whole into one row; ids number
the files by path with a range-partitioned index, so the file contents never
move for the numbering.  This is the layout the image jobs read.

Spark's file sources skip zero-length files, so an empty upload yields no
row here; a table of uploads kept elsewhere keeps its empty entries, which
the image jobs report as errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_index


def upload_table(spark: SparkSession, path: str, glob: str | None = None, id_col: str = "image_id") -> DataFrame:
    """Every file below ``path`` (optionally only names matching ``glob``), numbered by path."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )
    ids = global_index(files.select("path"), ["path"], name=id_col)
    return ids.join(files, "path").select(id_col, "path", "modified_at", "length", "content")
