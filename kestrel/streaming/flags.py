"""A CSV log of flagged results, written from a stream of flags: each flag once, across restarts.

Spark's state store remembers which flags have been seen, so no batch reads
the log.  Every attempt at a batch writes its own folder and then lists it as
committed.  Readers take one listed folder for each batch: a batch that was replayed,
or one that was interrupted, never shows twice or in part.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import fillmask
from kestrel.session import read_table, workspace
from kestrel.sources.csv import FLAG_LOG_SCHEMA, read_csv_typed, write_csv
from kestrel.sources.streams import table_stream
from kestrel.streaming import sinks

SCHEMA = T.StructType([T.StructField("flag_id", T.LongType()), *FLAG_LOG_SCHEMA.fields])


def append_batch(rows: DataFrame, log: str, batch_id: int) -> None:
    """Write one batch of the log and list it as committed."""
    folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
    write_csv(rows, os.path.join(log, folder))
    committed = rows.sparkSession.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
    committed.coalesce(1).write.mode("append").parquet(os.path.join(log, "committed"))


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All committed records of the log."""
    committed = sinks.read_optional(spark, os.path.join(log, "committed"))
    if committed is None:
        return spark.createDataFrame([], SCHEMA)
    folders = committed.groupBy("batch_id").agg(F.min("folder").alias("folder")).collect()
    return read_csv_typed(spark, [os.path.join(log, row.folder) for row in folders], SCHEMA)


def stream_flag_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Log ``result_flags`` as they arrive, with what each user saw; returns the whole log.

    Running it again with the same ``out_dir`` goes on where it stopped.
    """
    out = out_dir or workspace(spark, "stream_flag_log")
    log = os.path.join(out, "log_csv")
    scored = [read_table(spark, tables_dir, name) for name in ("mask_prompts", "mask_logits", "wordpieces")]
    flags = table_stream(spark, tables_dir, "result_flags", files_per_batch).dropDuplicates(["flag_id"])
    sinks.for_each_batch(flags, lambda batch, batch_id: append_batch(fillmask.shown_results(batch, *scored), log, batch_id), os.path.join(out, "checkpoint"))
    return read_log(spark, log)
