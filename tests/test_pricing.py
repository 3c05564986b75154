import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck
from kestrel.operators import features as feat
from kestrel.operators import regression as reg
from kestrel.operators import requests as req
from kestrel.plans import housing, housing_sql, pricing, pricing_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (pricing.vehicle_feature_schema, pricing_sql.VEHICLE_FEATURE_SCHEMA_SQL),
        (pricing.vehicle_feature_encoding, pricing_sql.VEHICLE_FEATURE_ENCODING_SQL),
        (pricing.quarantined_price_requests, pricing_sql.QUARANTINED_PRICE_REQUESTS_SQL),
        (pricing.validate_price_requests, pricing_sql.VALIDATE_PRICE_REQUESTS_SQL),
        (housing.home_complete_numeric_rows, housing_sql.HOME_COMPLETE_NUMERIC_ROWS_SQL),
        (pricing.vehicle_train_test_split, pricing_sql.VEHICLE_TRAIN_TEST_SPLIT_SQL),
        (housing.home_train_test_split, housing_sql.HOME_TRAIN_TEST_SPLIT_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))


def test_split_is_exact_disjoint_and_stable(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "k")
    a = reg.split_flags(df, "k")
    b = reg.split_flags(df.repartition(13), "k")
    held = a.where("is_test").count()
    assert held == math.ceil(0.2 * 5003)
    assert a.count() == 5003
    assert a.exceptAll(b).count() == 0
    small = reg.split_flags(spark.range(0, 11).withColumnRenamed("id", "k"), "k")
    assert 0 < small.where("is_test").count() < 11


def _numpy_fit(rows, names, target):
    x = np.array([[float(r[c]) for c in names] for r in rows])
    y = np.array([float(r[target]) for r in rows])
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


def test_vehicle_fit_matches_least_squares(spark, sf001):
    coefs = pricing.train_vehicle_price_model(spark, sf001).orderBy("position").collect()
    encoded = pricing.vehicle_feature_encoding(spark, sf001)
    split = pricing.vehicle_train_test_split(spark, sf001)
    cars = spark.read.parquet(os.path.join(sf001, "used_cars.parquet"))
    wide = (
        encoded.join(split.where(~F.col("is_test")), "car_id")
        .groupBy("car_id").pivot("feature", [c.feature for c in coefs[1:]]).agg(F.first("value"))
        .join(cars.select("car_id", "selling_price"), "car_id")
    )
    expected = _numpy_fit(wide.collect(), [c.feature for c in coefs[1:]], "selling_price")
    got = np.array([c.coefficient for c in coefs])
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6)
    assert [c.feature for c in coefs[:5]] == ["(intercept)", "year", "present_price", "kms_driven", "owner"]
    assert all(c.positive == (c.coefficient > 0) for c in coefs)


def test_home_fit_matches_least_squares(spark, sf001):
    coefs = housing.train_home_price_model(spark, sf001).orderBy("position").collect()
    complete = housing.home_complete_numeric_rows(spark, sf001)
    train = complete.join(housing.home_train_test_split(spark, sf001).where(~F.col("is_test")), "home_id")
    expected = _numpy_fit(train.collect(), housing.FEATURES, "sale_price")
    got = np.array([c.coefficient for c in coefs])
    # Compare fitted values on the training rows: the features may be nearly collinear.
    x = np.array([[1.0] + [float(r[c]) for c in housing.FEATURES] for r in train.collect()])
    assert np.allclose(x @ got, x @ expected, rtol=1e-6)


def test_saved_vehicle_model_reproduces_training(spark, sf001):
    model_dir = os.path.join(tempfile.mkdtemp(prefix="vehicle-model-"), "model")
    _, coefs = pricing.train_vehicle_model(spark, sf001, model_dir)
    # Coefficients come from the in-memory model; scores from the model read back from disk.
    table = {r.feature: r.coefficient for r in coefs.collect()}
    encoded = pricing.vehicle_feature_encoding(spark, sf001).collect()
    expected = {}
    for r in encoded:
        expected[r.car_id] = expected.get(r.car_id, table["(intercept)"]) + table[r.feature] * r.value
    scored = pricing.score_used_cars_with_saved_model(spark, sf001, model_dir=model_dir).collect()
    assert len(scored) == len(expected)
    assert all(abs(r.predicted - expected[r.car_id]) <= 1e-9 * max(1.0, abs(r.predicted)) for r in scored)
    assert all(r.predicted_rounded == round(r.predicted) for r in scored)
    held = pricing.vehicle_actual_vs_predicted(spark, sf001, model_dir=model_dir).collect()
    actual = [r.actual for r in held]
    assert held and all(abs(r.predicted - expected[r.car_id]) <= 1e-9 * max(1.0, abs(r.predicted)) for r in held)
    assert all(r.line_min == min(actual) and r.line_max == max(actual) for r in held)


def test_request_scoring_history_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="score-", dir=os.environ.get("TMPDIR", "/tmp"))
    scored = pricing.score_price_requests(spark, sf001, out_dir=out)
    failed = {r.request_id for r in scored.where(F.col("predicted_price").isNull()).collect()}
    quarantined = {r.request_id for r in pricing.quarantined_price_requests(spark, sf001).collect()}
    assert failed == quarantined
    history = pricing.price_request_history(spark, sf001)
    rows = history.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert [r.request_id for r in rows] == sorted(r.request_id for r in rows)
    assert len(rows) == scored.where(F.col("error").isNull()).count()


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf0001):
    model_dir = tempfile.mkdtemp(prefix="model-")
    pricing.train_vehicle_model(spark, sf0001, model_dir)
    out = tempfile.mkdtemp(prefix="stream-")
    first = pricing.stream_price_scoring(spark, sf0001, model_dir=model_dir, out_dir=out)
    n = first.count()
    again = pricing.stream_price_scoring(spark, sf0001, model_dir=model_dir, out_dir=out)
    assert again.count() == n
    batch = pricing.score_price_requests(spark, sf0001, model_dir=model_dir).where(F.col("error").isNull())
    assert again.exceptAll(batch.select(*pricing.HISTORY_COLUMNS)).count() == 0
    assert batch.count() == n


def test_number_parsing_rules(spark):
    rows = [(1, None), (2, ""), (3, "abc"), (4, " 1e3 "), (5, "NaN"), (6, "Infinity"), (7, "12,5"),
            (8, "١٢"), (9, "-3.5"), (10, "  "), (11, "1e999")]
    df = spark.createDataFrame(rows, "request_id bigint, year string")
    got = {r.request_id: (r.year, r.error) for r in req.parse_fields(df, ["year"]).collect()}
    assert got[4] == (1000.0, None) and got[8] == (12.0, None) and got[9] == (-3.5, None)
    assert "absent" in got[1][1] and "empty" in got[2][1] and "empty" in got[10][1]
    assert all("malformed" in got[i][1] for i in (3, 5, 6, 7, 11))
    zero = {r.request_id: (r.year, r.error) for r in req.parse_fields(df, ["year"], absent_is_zero=True).collect()}
    assert zero[1] == (0.0, None) and zero[2][0] is None


def test_indicator_layout_and_half_even(spark):
    features = feat.one_hot_schema([], {"c": ["a", "b", "c"]})
    assert [f.feature for f in features] == ["c_b", "c_c"]
    df = spark.createDataFrame([(1, "a"), (2, "c"), (3, "z"), (4, None)], "k int, c string")
    laid = {r.k: (r.f_1, r.f_2) for r in feat.lay_out(df, features, ["k"]).collect()}
    assert laid == {1: (0.0, 0.0), 2: (0.0, 1.0), 3: (0.0, 0.0), 4: (0.0, 0.0)}
    vals = spark.createDataFrame([(0.5,), (2.5,), (3.5,)], "x double")
    assert [r[0] for r in vals.select(reg.half_even(F.col("x")).cast("bigint")).collect()] == [0, 2, 4]


def test_form_rules(spark):
    rows = [
        (1, "2015", "4.73", "1000", "0", "Petrol", "Dealer", "Manual"),
        (2, " 2015", "4.731", "10.5", "4", "petrol", "Broker", ""),
        (3, "1989", "1e3", "-10", "3", "CNG", "Individual", "Automatic"),
        (4, None, None, None, None, None, None, None),
    ]
    cols = "request_id bigint, year string, present_price string, kms_driven string, owner string, " \
           "fuel_type string, seller_type string, transmission string"
    got = {r.request_id: (r.valid, list(r.failed)) for r in req.vehicle_form_rules(spark.createDataFrame(rows, cols)).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["year", "present_price", "kms_driven", "owner", "fuel_type", "seller_type", "transmission"])
    assert got[3] == (False, ["year"])
    assert got[4][0] is False and len(got[4][1]) == 7


def test_request_prices_follow_the_coefficients(spark, sf0001):
    model_dir = tempfile.mkdtemp(prefix="model-")
    _, coefs = pricing.train_vehicle_model(spark, sf0001, model_dir)
    table = {r.feature: r.coefficient for r in coefs.collect()}
    scored = pricing.score_price_requests(spark, sf0001, model_dir=model_dir).where(F.col("error").isNull()).collect()
    assert scored
    for r in scored:
        value = table["(intercept)"] + sum(table[c] * r[c] for c in pricing.NUMERIC)
        for col in pricing.CATEGORICAL:
            value += table.get(f"{col}_{r[col]}", 0.0)
        expected = round(value)
        assert r.predicted_price == expected or abs(value - math.floor(value) - 0.5) < 1e-9
