"""Least-squares price models: a repeatable split, the fit, and scoring.

Split: each row's key is hashed as ``md5('<seed>:<key>')``; the rows with
the smallest hashes (ties by key), ``ceil(fraction * n)`` of them, are held
out.  The exact cut is found without sorting the table: hashes are bucketed
by their first four hex digits, bucket sizes (at most 65,536 rows) give the
bucket holding the cut, and only that bucket's rows are ranked.  Membership
therefore depends on the keys and the seed only, not on partitioning or row
order, and any SQL engine with md5 can state it.

Fit: MLlib's ``LinearRegression`` with the normal-equation solver and no
regularisation.  Executors aggregate the small Gram matrix and the driver
solves it, so the data are read once whatever their size.

Scoring: the intercept plus the dot product of a row's features with the
coefficients, written as one column expression so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.features import Feature, slot

INTERCEPT = "(intercept)"


def _key_hash(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_flags(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """Add a boolean ``flag``: true for the held-out ``ceil(test_fraction * n)`` rows."""
    frac = Decimal(str(test_fraction))
    tagged = df.withColumn("_h", _key_hash(key, seed)).withColumn(
        "_b", F.conv(F.substring("_h", 1, 4), 16, 10).cast("int")
    )
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # The window runs over bucket sizes: at most 2^16 rows, so one task is enough.
    cuts = sizes.select(
        "_b",
        "_n",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.ceil(F.sum("_n").over(Window.partitionBy()).cast("decimal(38,0)") * F.lit(frac)).cast("bigint").alias("_target"),
    )
    joined = tagged.join(F.broadcast(cuts), "_b")
    whole = (F.col("_before") + F.col("_n")) <= F.col("_target")
    none = F.col("_before") >= F.col("_target")
    settled = joined.where(whole | none).withColumn(flag, whole)
    edge = joined.where(~whole & ~none)
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    edge = edge.withColumn(flag, (F.col("_before") + rank) <= F.col("_target"))
    out = settled.unionByName(edge)
    return out.drop("_h", "_b", "_n", "_before", "_target")


def fit_least_squares(laid_out: DataFrame, features: list[Feature], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept on the feature slots of ``laid_out``."""
    assembler = VectorAssembler(inputCols=[slot(f.position) for f in features], outputCol="features")
    lr = LinearRegression(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        fitIntercept=True, regParam=0.0, elasticNetParam=0.0, solver="normal", standardization=False,
    )
    return Pipeline(stages=[assembler, lr]).fit(laid_out)


def linear_model(model: PipelineModel) -> LinearRegressionModel:
    return model.stages[-1]


def coefficient_table(spark: SparkSession, model: PipelineModel, features: list[Feature]) -> DataFrame:
    lr = linear_model(model)
    rows = [(0, INTERCEPT, float(lr.intercept))]
    rows += [(f.position, f.feature, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    df = spark.createDataFrame(rows, "position int, feature string, coefficient double")
    return df.withColumn("positive", F.col("coefficient") > 0)


def prediction(model: PipelineModel, features: list[Feature]) -> Column:
    """Intercept plus features times coefficients, over the slots laid out by ``lay_out``."""
    lr = linear_model(model)
    coefs = lr.coefficients.toArray()
    if len(coefs) != len(features):
        raise ValueError(f"model has {len(coefs)} coefficients for {len(features)} features")
    total = F.lit(float(lr.intercept))
    for f, c in zip(features, coefs):
        total = total + F.col(slot(f.position)) * F.lit(float(c))
    return total


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def target_range(df: DataFrame, actual: str = "actual") -> DataFrame:
    """Add ``line_min`` and ``line_max``: the range of ``actual`` over all rows.

    The bounds are one aggregate row; its two values are added as literals.
    """
    lo, hi = df.agg(F.min(actual), F.max(actual)).first()
    return df.withColumn("line_min", F.lit(lo).cast("double")).withColumn("line_max", F.lit(hi).cast("double"))


def half_even(col: Column, places: int = 0) -> Column:
    return F.bround(col, places)


def error_report(held_out: DataFrame, model: str) -> DataFrame:
    """One row on the errors of ``predicted`` against ``actual``; measures are null without rows.

    ``r2`` is null when all actual values are equal.
    """
    error = F.col("predicted") - F.col("actual")
    spread = F.when(F.min("actual") < F.max("actual"), F.var_pop("actual"))
    return held_out.agg(
        F.count("*").alias("held_out"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(F.avg(error * error), spread)).alias("r2"),
    ).select(F.lit(model).alias("model"), "held_out", "rmse", "mae", "r2")
