"""The vehicle price model as batch and streaming jobs.

Training reads ``used_cars``: rows missing the target or a numeric input are
left out, the name and the target are dropped from the inputs, the numeric
columns are kept as doubles and each text column is one-hot coded (the first
sorted level is the baseline).  The feature list is frozen and saved next to
the fitted model, so scoring lays requests out exactly as in training.

Scoring reads ``price_requests`` (every field is text as submitted): numbers
are parsed, unusable fields are set aside in a quarantine table with the
reason, and successful predictions are appended once per request to a
prediction history.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.dates import month_name, utc_date
from kestrel.operators import features as feat
from kestrel.operators import regression as reg
from kestrel.operators import requests as req
from kestrel.operators.ranking import global_index
from kestrel.session import (
    latest_model_run,
    model_store,
    new_model_run,
    read_table,
    register_model_run,
    stored_table,
    workspace,
    write_and_reload,
)
from kestrel.sources.csv import read_csv_inferred
from kestrel.sources.streams import table_stream
from kestrel.streaming import sinks

CARS = "used_cars"
REQUESTS = "price_requests"
KEY = "car_id"
TARGET = "selling_price"
NOT_FEATURES = ("car_id", "car_name", "selling_price")
NUMERIC = ["year", "present_price", "kms_driven", "owner"]
CATEGORICAL = ["fuel_type", "seller_type", "transmission"]
REQUEST_KEY = "request_id"
# When a request was received.
ARRIVAL = "received_at"
HISTORY_COLUMNS = [REQUEST_KEY, *NUMERIC, *CATEGORICAL, "predicted_price"]


@dataclass(frozen=True)
class SavedModel:
    """Folder holding a fitted model (``model``) and its feature list (``features``)."""

    path: str

    @property
    def model_path(self) -> str:
        return os.path.join(self.path, "model")

    @property
    def features_path(self) -> str:
        return os.path.join(self.path, "features")

    def load(self, spark: SparkSession) -> tuple[PipelineModel, list[feat.Feature]]:
        return reg.load_model(self.model_path), feat.load_schema(spark, self.features_path)


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed vehicle listing CSV, inferring column types; a missing file fails."""
    return read_csv_inferred(spark, path)


def usable_cars(cars: DataFrame) -> DataFrame:
    """Listings with the target and every numeric input present."""
    return feat.drop_incomplete(cars, [TARGET, *NUMERIC])


def vehicle_features(used: DataFrame) -> list[feat.Feature]:
    """Numeric inputs in table order, then indicators of each text input in table order."""
    inputs = used.drop(*NOT_FEATURES)
    numeric = feat.numeric_columns(inputs)
    text = [f.name for f in inputs.schema.fields if isinstance(f.dataType, T.StringType)]
    return feat.one_hot_schema(numeric, feat.category_levels(inputs, text))


def _used(spark, tables_dir) -> DataFrame:
    return usable_cars(read_table(spark, tables_dir, CARS))


def _split(used: DataFrame) -> DataFrame:
    return reg.split_flags(used, KEY)


def vehicle_feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    used = _used(spark, tables_dir)
    return feat.encode_long(used, KEY, vehicle_features(used))


def vehicle_feature_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute, save and return the ordered feature list."""
    path = os.path.join(out_dir or workspace(spark, "vehicle_feature_schema"), "features")
    feat.save_schema(spark, vehicle_features(_used(spark, tables_dir)), path)
    return spark.read.parquet(path)


def vehicle_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(_used(spark, tables_dir).select(KEY)).select(KEY, "is_test")


def _fit(spark, tables_dir):
    used = _used(spark, tables_dir)
    features = vehicle_features(used)
    laid = feat.lay_out(_split(used), features, [KEY, TARGET, "is_test"])
    model = reg.fit_least_squares(laid.where(~F.col("is_test")), features, TARGET)
    return model, features, laid


# Part of the stored model's folder name; raise it when training changes.
MODEL_FORMAT = 2


def model_store_of(spark: SparkSession, tables_dir: str) -> str:
    """The model store of this listing table (see :func:`kestrel.session.model_store`)."""
    return model_store(spark, "vehicle_price", read_table(spark, tables_dir, CARS), MODEL_FORMAT)


def saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> SavedModel:
    """The model saved in ``model_dir``, else the newest stored model of the listings (trained if none)."""
    if model_dir:
        return SavedModel(model_dir)
    latest = latest_model_run(spark, model_store_of(spark, tables_dir))
    return SavedModel(latest) if latest else train_vehicle_model(spark, tables_dir)[0]


def train_vehicle_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[SavedModel, DataFrame]:
    """Fit on the training rows and save model and feature list; returns them and the coefficients.

    Saved in ``out_dir`` (a new folder), by default a new run of the listing table's model store.
    """
    store = None if out_dir else model_store_of(spark, tables_dir)
    saved = SavedModel(out_dir or new_model_run(store))
    model, features, _ = _fit(spark, tables_dir)
    reg.save_model(model, saved.model_path)
    feat.save_schema(spark, features, saved.features_path)
    if store:
        register_model_run(spark, store, saved.path)
    return saved, reg.coefficient_table(spark, model, features)


def train_vehicle_price_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_vehicle_model(spark, tables_dir, out_dir)[1]


def vehicle_actual_vs_predicted(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out listings with actual and predicted price under the saved model, and the target range."""
    model, features = saved_model(spark, tables_dir, model_dir).load(spark)
    laid = feat.lay_out(_split(_used(spark, tables_dir)), features, [KEY, TARGET, "is_test"])
    held = laid.where(F.col("is_test")).select(
        KEY, F.col(TARGET).alias("actual"), reg.prediction(model, features).alias("predicted")
    )
    return reg.target_range(held)


def score_used_cars_with_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every usable listing with a reloaded model: the one in ``model_dir``, else the newest stored one."""
    model, features = saved_model(spark, tables_dir, model_dir).load(spark)
    laid = feat.lay_out(_used(spark, tables_dir), features, [KEY])
    predicted = reg.prediction(model, features)
    return laid.select(KEY, predicted.alias("predicted"), reg.half_even(predicted).cast("bigint").alias("predicted_rounded"))


def _requests(spark, tables_dir) -> DataFrame:
    return req.dedupe(read_table(spark, tables_dir, REQUESTS), REQUEST_KEY)


def score_requests(requests: DataFrame, model: PipelineModel, features: list[feat.Feature], keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed fields, the rounded prediction (null on a parse error) and the error, after the columns in ``keep``."""
    parsed = req.parse_fields(requests.select(*keep, REQUEST_KEY, *NUMERIC, *CATEGORICAL), NUMERIC)
    laid = feat.lay_out(parsed, features, [*parsed.columns])
    price = reg.half_even(reg.prediction(model, features)).try_cast("bigint")
    priced = laid.withColumn("predicted_price", F.when(F.col("error").isNull(), price))
    no_price = F.when(F.col("predicted_price").isNull(), F.lit("prediction out of range"))
    return priced.select(
        *keep, REQUEST_KEY, *NUMERIC, *CATEGORICAL, "predicted_price", F.coalesce("error", no_price).alias("error")
    )


def record_outcomes(scored: DataFrame, history_path: str, quarantine_path: str, batch_id: int | None = None) -> None:
    """Append successes to the history and failures to the quarantine, once per request.

    Without ``batch_id`` rows already in the history are skipped and the rest
    appended.  With ``batch_id`` (a streaming micro-batch) the tables are
    partitioned by batch and written with :func:`sinks.write_new_keys`, so a
    replayed batch rewrites the same rows instead of adding them twice.
    """
    spark = scored.sparkSession
    ok = scored.where(F.col("error").isNull()).select(*HISTORY_COLUMNS)
    failed = scored.where(F.col("error").isNotNull()).select(REQUEST_KEY, *NUMERIC, *CATEGORICAL, "error")
    for rows, path in ((ok, history_path), (failed, quarantine_path)):
        if batch_id is None:
            seen = sinks.read_optional(spark, path)
            req.append_new(rows, seen, REQUEST_KEY).write.mode("append").parquet(path)
        else:
            sinks.write_new_keys(rows, path, REQUEST_KEY, batch_id)


def score_price_requests(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score all requests; stores them in a new folder below ``scored``, appends to ``history`` and ``quarantine`` under ``out_dir``."""
    model, features = saved_model(spark, tables_dir, model_dir).load(spark)
    out = out_dir or workspace(spark, "score_price_requests")
    scored = write_and_reload(score_requests(_requests(spark, tables_dir), model, features), os.path.join(out, "scored", uuid.uuid4().hex))
    record_outcomes(scored, os.path.join(out, "history"), os.path.join(out, "quarantine"))
    return scored


def quarantined_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request and numeric field that cannot be parsed, with the reason.

    Rows sharing a request_id are copies, so they fail alike: each row is
    checked where it lies and only the few failure rows are deduplicated.
    """
    raw = read_table(spark, tables_dir, REQUESTS)
    return req.field_failures(raw, REQUEST_KEY, NUMERIC).dropDuplicates([REQUEST_KEY, "field"])


def validate_price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form rules per request; copies are checked where they lie and the narrow verdicts deduplicated."""
    raw = read_table(spark, tables_dir, REQUESTS)
    return req.vehicle_form_rules(raw, REQUEST_KEY).dropDuplicates([REQUEST_KEY])


def history_in_order(history: DataFrame) -> DataFrame:
    """The history with ``seq``, the 1-based rank of request_id, first."""
    ranked = global_index(history.select(*HISTORY_COLUMNS), [REQUEST_KEY], name="seq")
    return ranked.select((F.col("seq") + 1).alias("seq"), *HISTORY_COLUMNS)


# Part of the stored history's folder name; raise it when scoring changes.
HISTORY_FORMAT = 1


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request that got a price, with the time it was received; scored once and read from then on."""

    def score() -> DataFrame:
        scored = score_requests(_requests(spark, tables_dir), *saved_model(spark, tables_dir).load(spark), keep=(ARRIVAL,))
        return scored.where(F.col("error").isNull()).drop("error")

    inputs = [read_table(spark, tables_dir, name) for name in (REQUESTS, CARS)]
    return stored_table(spark, "price_history", inputs, HISTORY_FORMAT, score)


def price_request_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """The recorded predictions in order: those at ``history_path``, else the stored ones of these tables."""
    history = spark.read.parquet(history_path) if history_path else stored_history(spark, tables_dir)
    return history_in_order(history)


def vehicle_price_history_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and average of the recorded predictions for each UTC day on which requests arrived."""
    days = stored_history(spark, tables_dir).groupBy(utc_date(F.col(ARRIVAL)).alias("day"))
    return days.agg(F.count("*").alias("predictions"), F.avg("predicted_price").alias("average_price"))


def run_month(requests: DataFrame, months: list[str], model: PipelineModel, features: list[feat.Feature], out: str) -> tuple:
    """Score the requests received in ``months`` and add those with a price to the lasting history below ``out``.

    The history is split by the month of arrival, so a run reads only the parts
    that its own requests can be in.  Failed requests go to a quarantine of the
    same form, with their reason.  Requests already recorded are left out, so a
    run can be repeated.  Returns the last month, the run's requests, how many failed, how
    many it added and the history's size.
    """
    spark = requests.sparkSession
    chosen = req.dedupe(requests.where(F.col("month").isin(months)), REQUEST_KEY)
    folder = os.path.join(out, "runs", f"{months[-1]}-{uuid.uuid4().hex}")
    scored = write_and_reload(score_requests(chosen, model, features, keep=("month",)), folder)
    sizes = {}
    for name, rows in (("history", scored.where(F.col("error").isNull()).drop("error")), ("quarantine", scored.where(F.col("error").isNotNull()))):
        path = os.path.join(out, name)
        recorded = sinks.read_optional(spark, path)
        before = 0
        if recorded is not None:
            before = recorded.count()
            rows = rows.join(recorded.where(F.col("month").isin(months)).select(REQUEST_KEY), REQUEST_KEY, "left_anti")
        rows.write.mode("append").partitionBy("month").parquet(path)
        after = sinks.read_optional(spark, path)
        sizes[name] = (before, 0 if after is None else after.count())
    failed = scored.where(F.col("error").isNotNull()).count()
    before, after = sizes["history"]
    return months[-1], scored.count(), failed, after - before, after


def monthly_price_scoring_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One scoring run for each month with requests, all adding to one history; what each run did.

    A run also takes the requests of the run before it, so late ones are not missed.
    """
    model, features = saved_model(spark, tables_dir).load(spark)
    out = out_dir or workspace(spark, "monthly_price_scoring_runs")
    requests = read_table(spark, tables_dir, REQUESTS).withColumn("month", month_name(utc_date(F.col(ARRIVAL))))
    months = sorted(row.month for row in requests.select("month").distinct().collect())
    report = [run_month(requests, months[max(at - 1, 0) : at + 1], model, features, out) for at in range(len(months))]
    return spark.createDataFrame(report, "month string, requests long, failed long, added long, history_rows long")


def mispriced_vehicle_listings(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Each listing's price against that of a model fitted on the other groups of listings.

    ``deviation`` is the gap in units of the root mean squared gap of all listings.
    """
    used = _used(spark, tables_dir)
    features = vehicle_features(used)
    laid = feat.lay_out(used, features, [KEY, TARGET]).withColumn("_group", F.pmod(F.col(KEY), F.lit(groups)))
    laid = write_and_reload(laid, workspace(spark, "mispriced_vehicle_listings"))
    sizes = dict(laid.groupBy("_group").count().collect())
    expected = F.lit(None).cast("double")
    for group in sizes:
        if len(sizes) > 1:
            model = reg.fit_least_squares(laid.where(F.col("_group") != group), features, TARGET)
            expected = F.when(F.col("_group") == group, reg.prediction(model, features)).otherwise(expected)
    valued = laid.select(KEY, F.col(TARGET).cast("double").alias(TARGET), expected.alias("expected_price"))
    valued = valued.withColumn("gap", F.col(TARGET) - F.col("expected_price"))
    spread = valued.agg(F.sqrt(F.avg(F.col("gap") * F.col("gap")))).first()[0]
    return valued.withColumn("deviation", F.try_divide("gap", F.nullif(F.lit(spread).cast("double"), F.lit(0.0))))


def stream_price_scoring(
    spark: SparkSession,
    tables_dir: str,
    model_dir: str | None = None,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score ``price_requests`` as a file stream and append successes to the history.

    The stream runs until the files present have been consumed
    (``availableNow``); running it again with the same ``out_dir`` resumes from
    its checkpoint.  Returns the history.
    """
    model, features = saved_model(spark, tables_dir, model_dir).load(spark)
    out = out_dir or workspace(spark, "stream_price_scoring")
    history, quarantine = os.path.join(out, "history"), os.path.join(out, "quarantine")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(req.dedupe(batch, REQUEST_KEY), model, features)
        record_outcomes(scored, history, quarantine, batch_id)

    stream = table_stream(spark, tables_dir, REQUESTS, files_per_batch)
    sinks.for_each_batch(stream, score_batch, os.path.join(out, "checkpoint"))
    stored = sinks.read_keyed(spark, history)
    if stored is None:  # no request succeeded
        stored = score_requests(_requests(spark, tables_dir).limit(0), model, features)
    return stored.select(*HISTORY_COLUMNS)
