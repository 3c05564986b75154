"""Stable shards of whole rows by jump consistent hashing.

A key's shard depends on the key and the number of shards alone.  Going from n
to n + 1 shards moves one key in n + 1, and only into the new shard.  No table
of shards is kept.  Null keys are one key like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each shard's rows are numbered in so many independent parts.
PARTS = 1024
# Column that holds the shard of a written row.
SHARD = "kestrel_shard"


def jump_hash(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of ``key``.

    From shard b a key jumps ahead to floor((b + 1) / u), u being a random
    number that hangs on key and b; its shard is the last one it visits.
    """

    def jump(state: Column, _: Column) -> Column:
        b = state["next"]
        u = (F.shiftrightunsigned(F.xxhash64(key, b), 33) + 1).cast("double") / float(1 << 31)
        ahead = F.struct(b.alias("shard"), F.floor((b + 1).cast("double") / u).alias("next"))
        return F.when(b < shards, ahead).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["shard"].cast("int"))


def write(docs: DataFrame, shards: int, folder: str, key: str = "doc_id") -> DataFrame:
    """Write the whole rows of ``docs`` to the new ``folder``, one subfolder per shard, and return what was written.

    Large shards are written by several tasks, as several files.
    """
    placed = docs.withColumn(SHARD, jump_hash(F.col(key), shards))
    placed.hint("rebalance", SHARD).write.partitionBy(SHARD).option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder)


def manifest(written: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """What the shards of :func:`write` hold: ``key``, size, text_crc32, shard, slot and grown_shard of each row.

    ``size`` is the text's UTF-8 bytes plus one.  ``slot`` numbers a shard's
    rows from 0 without gaps.  ``grown_shard`` is the shard if there were one
    more.  Repeated rows are counted per input partition, shared out, and
    listed again in the end, so that none makes a large group.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    facts = written.select(key, F.col(SHARD).alias("shard"), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.spark_partition_id().alias("_from"))
    same = [key, "shard", "size", "text_crc32", "_from"]
    groups = facts.groupBy(same).agg(F.count("*").alias("_rows"))
    groups = groups.withColumns({
        "grown_shard": jump_hash(F.col(key), shards + 1),
        "_part": F.pmod(F.xxhash64(*same), F.lit(PARTS)),
    })
    # At most shards * PARTS rows, whatever the table holds.
    totals = groups.groupBy("shard", "_part").agg(F.sum("_rows").alias("_total"))
    before = F.sum("_total").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_total")
    starts = totals.select("shard", "_part", before.alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(same).rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("_start") + F.sum("_rows").over(within) - F.col("_rows")
    placed = groups.join(starts, ["shard", "_part"]).withColumn("_first", first)
    slots = F.explode(F.sequence("_first", F.col("_first") + F.col("_rows") - 1)).alias("slot")
    return placed.select(key, "size", "text_crc32", "shard", slots, "grown_shard")
