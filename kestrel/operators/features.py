"""Feature preparation for the price models: column selection, complete-row
filtering, one-hot indicators and a frozen feature schema.

A feature schema is a small table ``(position, feature, source_column,
level)``: numeric features read their source column as a double, indicator
features are 1.0 when the source column equals ``level`` exactly and 0.0
otherwise (a null or unseen value gives 0.0).  The schema is computed once
from the training rows, stored, and reused to lay out any later rows, so
training and scoring always agree on the order and meaning of features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_DDL = "position int, feature string, source_column string, level string"


@dataclass(frozen=True)
class Feature:
    position: int
    feature: str
    source_column: str
    level: str | None

    def column(self) -> Column:
        src = F.col(f"`{self.source_column}`")
        if self.level is None:
            return src.cast("double")
        return F.when(src == F.lit(self.level), F.lit(1.0)).otherwise(F.lit(0.0))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in numeric_columns(df)])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN, for floating columns) in any of ``columns`` (all by default)."""
    return df.na.drop(how="any", subset=columns)


def category_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values of each column, sorted by code point.

    One distributed distinct over (column, value) pairs; only the levels reach
    the driver, which needs them as the features of the model.
    """
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v")) for c in columns])
    distinct = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        levels[r.c].append(r.v)
    # Python compares strings by code point, as Spark's binary string order does.
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_schema(numeric: list[str], levels: dict[str, list[str]], drop_first: bool = True) -> list[Feature]:
    """Numeric features first, then ``<column>_<level>`` indicators per categorical
    column in the given order, less the first sorted level when ``drop_first``."""
    out = [Feature(i + 1, c, c, None) for i, c in enumerate(numeric)]
    for col, values in levels.items():
        for v in values[1:] if drop_first else values:
            out.append(Feature(len(out) + 1, f"{col}_{v}", col, v))
    return out


def schema_frame(spark: SparkSession, features: list[Feature]) -> DataFrame:
    rows = [(f.position, f.feature, f.source_column, f.level) for f in features]
    return spark.createDataFrame(rows, SCHEMA_DDL)


def save_schema(spark: SparkSession, features: list[Feature], path: str) -> None:
    schema_frame(spark, features).coalesce(1).write.parquet(path)


def load_schema(spark: SparkSession, path: str) -> list[Feature]:
    rows = spark.read.parquet(path).orderBy("position").collect()
    return [Feature(r.position, r.feature, r.source_column, r.level) for r in rows]


def slot(position: int) -> str:
    """Column name of a feature slot in a laid-out frame."""
    return f"f_{position}"


def lay_out(df: DataFrame, features: list[Feature], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one double column per feature, named by :func:`slot`."""
    return df.select(*[F.col(f"`{c}`") for c in keep], *[f.column().alias(slot(f.position)) for f in features])


def encode_long(df: DataFrame, key: str, features: list[Feature]) -> DataFrame:
    """One row per input row and feature: key, position, feature name and value."""
    cells = F.array(
        *[
            F.struct(
                F.lit(f.position).cast("int").alias("position"),
                F.lit(f.feature).alias("feature"),
                f.column().alias("value"),
            )
            for f in features
        ]
    )
    return df.select(F.col(key), F.inline(cells))
