"""Compare a job's rows with a DuckDB statement over the same parquet inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUTS = ("subscriptions", "plans", "page_views", "snapshots")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 9) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s} duckdb-only {only_d}")
    return len(s_rows)
