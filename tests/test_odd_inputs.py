"""A single unusual input gives an error or a null, and never stops a job."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from kestrel.operators import features, fillmask, requests
from kestrel.plans import pricing
from kestrel.session import model_store


def test_softmax_with_infinite_logits(spark):
    low = float("-inf")
    rows = spark.createDataFrame([(1, [low, 0.0, 0.0]), (2, [low, low])], "id int, logits array<float>")
    got = {r.id: r.p for r in fillmask.with_softmax(rows).collect()}
    assert got == {1: [0.0, 0.5, 0.5], 2: [None, None]}


def test_form_numbers_start_with_a_digit_and_end_the_text(spark):
    texts = ["2015", "2015\n", ".5", "1e3", " 1"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(requests.FORM_NUMBER)).collect()] == [True, False, False, True, False]


def test_changed_table_gets_a_new_model_store(spark, tmp_path):
    def store():
        return model_store(spark, "test", spark.read.parquet(str(tmp_path / "t.parquet")), 1)

    os.mkdir(tmp_path / "t.parquet")
    for name, rows in (("a", 5), ("b", 5000)):
        spark.range(rows).coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("part-*.parquet"))
        shutil.copy(part, tmp_path / "t.parquet" / "part-0.parquet")
        if name == "a":
            first = store()
            assert store() == first
    assert store() != first


def test_one_hot_levels_have_no_limit(spark):
    levels = features.category_levels(spark.range(1_001).selectExpr("string(id) c"), ["c"])
    assert levels == {"c": sorted(map(str, range(1_001)))}


def test_scoring_again_adds_no_request_twice(spark, sf0001, tmp_path):
    first = pricing.score_price_requests(spark, sf0001, out_dir=str(tmp_path)).count()
    history = spark.read.parquet(str(tmp_path / "history")).count()
    assert pricing.score_price_requests(spark, sf0001, out_dir=str(tmp_path)).count() == first
    assert spark.read.parquet(str(tmp_path / "history")).count() == history
