"""Small relational helpers used across jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key, "inner")
        .drop(key)
    )


def date_spine(spark: SparkSession, lo: dt.date, hi: dt.date, name: str) -> DataFrame:
    """One row per day from ``lo`` to ``hi``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(name)
    )


def open_spine(bounds: DataFrame, lo: dt.date, hi_col: str, name: str) -> DataFrame:
    """Days from ``lo`` to the date in the one-row ``bounds`` column; empty if it is earlier."""
    hi = F.col(hi_col)
    days = F.when(hi >= F.lit(lo), F.sequence(F.lit(lo), hi)).otherwise(
        F.array().cast("array<date>")
    )
    return bounds.select(F.explode(days).alias(name))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` or NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num / den)


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Wide to long, keeping NULL values and one row per id and column."""
    return df.unpivot(ids, columns, name, value)
