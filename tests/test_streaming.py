import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.plans import pricing


def _same(a, b):
    cols = b.columns
    a = a.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_table(spark, src_dir, name, dest_dir, parts):
    """Write table ``name`` as ``parts`` files; returns the file paths in order."""
    staging = os.path.join(tempfile.mkdtemp(prefix="parts-"), name)
    spark.read.parquet(os.path.join(src_dir, f"{name}.parquet")).repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _deliver(files, tables_dir, name, upto):
    folder = os.path.join(tables_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def test_price_stream_across_restart(spark, sf0001):
    tables = tempfile.mkdtemp(prefix="tables-")
    os.symlink(os.path.join(sf0001, "used_cars.parquet"), os.path.join(tables, "used_cars.parquet"))
    files = _split_table(spark, sf0001, "price_requests", tables, 3)
    model_dir = tempfile.mkdtemp(prefix="model-")
    pricing.train_vehicle_model(spark, sf0001, model_dir)
    out = tempfile.mkdtemp(prefix="out-")
    _deliver(files, tables, "price_requests", 2)
    pricing.stream_price_scoring(spark, tables, model_dir=model_dir, out_dir=out, files_per_batch=1)
    _deliver(files, tables, "price_requests", 3)
    got = pricing.stream_price_scoring(spark, tables, model_dir=model_dir, out_dir=out, files_per_batch=1)
    batch = pricing.score_price_requests(spark, sf0001, model_dir=model_dir).where(F.col("error").isNull())
    assert _same(got, batch.select(*pricing.HISTORY_COLUMNS))
