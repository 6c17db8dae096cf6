"""Declared schemas of the four raw inputs and validated, pruned reads.

Every job reads its inputs through :func:`read_input`. The file's own schema is
checked against the declared one before any data is scanned, so a missing or
mistyped column fails the run up front instead of silently turning into nulls.
Only the columns a job asks for are selected, so the parquet scan reads nothing
else.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "subscriptions": T.StructType([
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("entitlement", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("offer_code", T.StringType()),
    ]),
    "plans": T.StructType([
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("billing_frequency", T.StringType()),
    ]),
    "page_views": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("partition_dt", T.DateType()),
        T.StructField("view_dt", T.DateType()),
        T.StructField("view_ts", T.TimestampType()),
        T.StructField("page_path", T.StringType()),
        T.StructField("device", T.StringType()),
    ]),
    "snapshots": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("partition_dt", T.DateType()),
        T.StructField("save", T.LongType()),
        T.StructField("erp", T.LongType()),
        T.StructField("crossplatform", T.IntegerType()),
    ]),
}

# Columns the activation pipeline cannot run without.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "subscriptions": ("subscriber_id", "user_id", "entitlement", "start_ts"),
    "plans": ("subscriber_id", "platform", "billing_frequency"),
    "page_views": ("user_id", "partition_dt", "view_dt"),
    "snapshots": ("user_id", "partition_dt", "save", "erp", "crossplatform"),
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class InputSchemaError(ValueError):
    """An input lacks a declared column or stores it with an incompatible type."""


def _compatible(declared: T.DataType, actual: T.DataType, name: str) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(declared, T.StringType) and name == "user_id":
        # Viewer ids may be stored as text or as numbers; both compare as text.
        return isinstance(actual, (T.StringType,) + _INTEGRAL)
    return type(declared) is type(actual)


def validate_schema(name: str, schema: T.StructType, columns: tuple[str, ...]) -> None:
    """Raise :class:`InputSchemaError` unless ``schema`` holds ``columns`` as declared."""
    declared = {f.name: f.dataType for f in INPUT_SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in columns if c not in actual]
    if missing:
        raise InputSchemaError(f"{name}: missing required column(s) {missing}")
    wrong = [
        f"{c} is {actual[c].simpleString()}, expected {declared[c].simpleString()}"
        for c in columns
        if not _compatible(declared[c], actual[c], c)
    ]
    if wrong:
        raise InputSchemaError(f"{name}: mistyped column(s): {'; '.join(wrong)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read one raw input, validated, with only ``columns`` selected.

    Timestamps keep their stored type (instant or wall clock in UTC); the date
    functions handle both. Integral ids are widened to the declared type.
    """
    columns = tuple(columns or REQUIRED_COLUMNS[name])
    df = spark.read.parquet(table_path(data_dir, name))
    validate_schema(name, df.schema, columns)
    declared = {f.name: f.dataType for f in INPUT_SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        want = declared[c]
        if isinstance(want, T.TimestampType) or actual[c] == want:
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast(want).alias(c))
    return df.select(out)


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of one run, each restricted to the columns jobs use."""

    subscriptions: DataFrame
    plans: DataFrame
    page_views: DataFrame
    snapshots: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read and validate the four inputs of the activation pipeline."""
    return Inputs(
        subscriptions=read_input(spark, data_dir, "subscriptions"),
        plans=read_input(spark, data_dir, "plans"),
        page_views=read_input(spark, data_dir, "page_views"),
        snapshots=read_input(spark, data_dir, "snapshots"),
    )


def date_range_filter(column: str, lo: dt.date | None, hi: dt.date | None) -> Column:
    """Inclusive date-range predicate that parquet can push down as min/max pruning."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return cond
