"""The home price model as batch jobs over the ``homes`` table.

Cleaning keeps the numeric columns and drops every row with a gap in any of
them, including columns the model never uses.  The model is ordinary least
squares on thirteen size, quality and age features; a variant adds a
dwelling-class code, read by its numeric value, and the street frontage.
Requests arrive as text fields, where an absent field counts as zero.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.numbers import parse_number
from kestrel.operators import features as feat
from kestrel.operators import regression as reg
from kestrel.operators import requests as req
from kestrel.plans.pricing import SavedModel, vehicle_actual_vs_predicted
from kestrel.session import latest_model_run, model_store, new_model_run, read_table, register_model_run

HOMES = "homes"
KEY = "home_id"
TARGET = "sale_price"
FEATURES = [
    "lot_area", "overall_qual", "overall_cond", "year_built", "first_flr_sf", "second_flr_sf", "gr_liv_area",
    "full_bath", "bedroom_abv_gr", "tot_rms_abv_grd", "fireplaces", "garage_cars", "garage_area",
]
CODED_CATEGORY = "ms_sub_class"
CODED_FEATURES = [CODED_CATEGORY, "lot_frontage", *FEATURES]


def numeric_features(names: list[str]) -> list[feat.Feature]:
    return [feat.Feature(i + 1, c, c, None) for i, c in enumerate(names)]


def complete_numeric_rows(homes: DataFrame) -> DataFrame:
    """Numeric columns only, without any row holding a null or NaN in them."""
    return feat.drop_incomplete(feat.select_numeric(homes))


def _complete(spark, tables_dir) -> DataFrame:
    return complete_numeric_rows(read_table(spark, tables_dir, HOMES))


def home_complete_numeric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _complete(spark, tables_dir)


def home_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.split_flags(_complete(spark, tables_dir).select(KEY), KEY).select(KEY, "is_test")


def _fit(spark, tables_dir):
    features = numeric_features(FEATURES)
    split = reg.split_flags(_complete(spark, tables_dir), KEY)
    laid = feat.lay_out(split, features, [KEY, TARGET, "is_test"])
    model = reg.fit_least_squares(laid.where(~F.col("is_test")), features, TARGET)
    return model, features, laid


# Part of the stored model's folder name; raise it when training changes.
MODEL_FORMAT = 2


def model_store_of(spark: SparkSession, tables_dir: str) -> str:
    """The model store of this homes table (see :func:`kestrel.session.model_store`)."""
    return model_store(spark, "home_price", read_table(spark, tables_dir, HOMES), MODEL_FORMAT)


def train_home_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[SavedModel, DataFrame]:
    """Fit on the training rows, save model and feature list; returns them and the coefficients.

    Saved in ``out_dir`` (a new folder), by default a new run of the homes table's model store.
    """
    store = None if out_dir else model_store_of(spark, tables_dir)
    saved = SavedModel(out_dir or new_model_run(store))
    model, features, _ = _fit(spark, tables_dir)
    reg.save_model(model, saved.model_path)
    feat.save_schema(spark, features, saved.features_path)
    if store:
        register_model_run(spark, store, saved.path)
    return saved, reg.coefficient_table(spark, model, features)


def train_home_price_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_home_model(spark, tables_dir, out_dir)[1]


def home_actual_vs_predicted(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out homes with actual and predicted price under the saved model, and the target range."""
    model, features = SavedModel(model_dir or saved_home_model_dir(spark, tables_dir)).load(spark)
    split = reg.split_flags(_complete(spark, tables_dir), KEY)
    laid = feat.lay_out(split, features, [KEY, TARGET, "is_test"])
    held = laid.where(F.col("is_test")).select(
        KEY, F.col(TARGET).alias("actual"), reg.prediction(model, features).alias("predicted")
    )
    return reg.target_range(held)


def fit_home_price_coded_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares with the dwelling-class code taken by value as a numeric feature."""
    homes = read_table(spark, tables_dir, HOMES)
    coded = homes.withColumn(CODED_CATEGORY, parse_number(F.col(CODED_CATEGORY)))
    rows = feat.drop_incomplete(coded.select(KEY, *CODED_FEATURES, TARGET))
    training = home_train_test_split(spark, tables_dir).where(~F.col("is_test")).select(KEY)
    features = numeric_features(CODED_FEATURES)
    laid = feat.lay_out(rows.join(training, KEY), features, [KEY, TARGET])
    model = reg.fit_least_squares(laid, features, TARGET)
    return reg.coefficient_table(spark, model, features)


def score_requests(requests: DataFrame, model: PipelineModel, features: list[feat.Feature], key: str = KEY) -> DataFrame:
    """Price per request, rounded half-even to cents; an absent field is 0, an empty or malformed one an error."""
    names = [f.source_column for f in features]
    parsed = req.parse_fields(requests.select(key, *names), names, absent_is_zero=True)
    laid = feat.lay_out(parsed, features, [key, "error"])
    price = reg.half_even(reg.prediction(model, features), 2)
    return laid.select(key, F.when(F.col("error").isNull(), price).alias("predicted_price"), "error")


def score_home_requests(spark: SparkSession, requests: DataFrame, model_dir: str) -> DataFrame:
    """Score housing requests (one text column per feature) with a saved home model."""
    model, features = SavedModel(model_dir).load(spark)
    return score_requests(requests, model, features)


def saved_home_model_dir(spark: SparkSession, tables_dir: str) -> str:
    """The newest stored home model of this table (trained if none); returns its folder."""
    latest = latest_model_run(spark, model_store_of(spark, tables_dir))
    return latest or train_home_model(spark, tables_dir)[0].path


def evaluate_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the vehicle and the home price model on their held-out rows."""
    vehicles = reg.error_report(vehicle_actual_vs_predicted(spark, tables_dir), "vehicle")
    return vehicles.unionByName(reg.error_report(home_actual_vs_predicted(spark, tables_dir), "home"))
