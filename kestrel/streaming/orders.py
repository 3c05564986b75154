"""Store orders arriving as a stream: the cleaned table and monthly totals.

Each arriving file of order lines is cleaned exactly as in batch.  The
cleaned rows go to Spark's Parquet file sink (exactly once per committed
batch).  Monthly totals are a streaming aggregate without a watermark, so
late lines update old months; the state holds one row per month, and the
whole small result is stored as a new snapshot after every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import sales
from kestrel.session import read_table, workspace
from kestrel.sources.streams import table_stream
from kestrel.streaming import sinks

ORDERS = "store_orders"


def stream_clean_store_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Clean ``store_orders`` as a stream into ``<out_dir>/cleaned``; returns the cleaned table."""
    out = out_dir or workspace(spark, "stream_clean_store_orders")
    cleaned = sales.clean_orders(table_stream(spark, tables_dir, ORDERS, files_per_batch))
    path = os.path.join(out, "cleaned")
    sinks.append_files(cleaned, path, os.path.join(out, "checkpoint"))
    return spark.read.parquet(path)


def stream_monthly_sales(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep ``<out_dir>/monthly_sales`` equal to the monthly totals of all orders seen so far."""
    out = out_dir or workspace(spark, "stream_monthly_sales")
    cleaned = sales.clean_orders(table_stream(spark, tables_dir, ORDERS, files_per_batch))
    path = os.path.join(out, "monthly_sales")

    def publish(totals: DataFrame, batch_id: int) -> None:
        sinks.write_version(totals.coalesce(1), path, batch_id)

    sinks.for_each_batch(sales.monthly_sales(cleaned), publish, os.path.join(out, "checkpoint"), "complete")
    stored = sinks.read_latest(spark, path)
    # No order has come in yet.
    return sales.monthly_sales(sales.clean_orders(read_table(spark, tables_dir, ORDERS).limit(0))) if stored is None else stored
