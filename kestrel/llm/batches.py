"""Smaller Arrow batches for jobs over texts.

Spark hands Python tasks 10,000 rows at a time by default, which for long texts is
much memory, held once by the JVM and once by Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def batches_of(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Jobs that are run (not only planned) inside the block get so many rows at a time."""
    before = spark.conf.get(_ROWS)
    spark.conf.set(_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_ROWS, before)
