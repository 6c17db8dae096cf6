"""Keeping the feature table current: partial refresh and resumable month-by-month backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators.features import CohortPipeline
from cohortcast.plans.cohort_jobs import FEATURE_TABLE, daily_cohort_features
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import hadoop_fs, overwrite_partitions, publish, read_published
from cohortcast.sources.tables import read_input, read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec


def incremental_feature_refresh(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC,
                                refresh_from: dt.date | None = None) -> DataFrame:
    """Recompute start dates from ``refresh_from`` on and merge them into the stored table.

    Recomputed days replace stored ones, new days are added and stored days
    from ``refresh_from`` on that no longer have members disappear; earlier
    rows are kept as stored. Only page-view partitions from ``refresh_from``
    and snapshot partitions from ``refresh_from + 28`` are read. Without a
    stored table the full history is built first.
    """
    r = refresh_from or spec.score_start
    table = dataset_table(spark, data_dir, FEATURE_TABLE)
    stored = read_published(spark, table)
    if stored is None:
        daily_cohort_features(spark, data_dir, spec)
        stored = read_published(spark, table)
    recent = CohortPipeline(read_inputs(spark, data_dir), spec, max(r, spec.train_start), None).daily()
    merged = stored.where(F.col("start_dt") < F.lit(r)).unionByName(recent)
    publish(merged, table)
    return read_published(spark, table)


BACKFILL_TABLE = "feature_backfill"


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def feature_backfill_resumable(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC,
                               stop_after: int | None = None) -> DataFrame:
    """Build the daily feature table one calendar month of start dates at a time.

    Each month is a separate job that reads only the partitions its start
    dates reach and replaces its own month partition. Once it is in place, a
    month is recorded in the ledger if snapshots have arrived from beyond the
    day-28 snapshot of its last start date. A restart skips recorded months
    and builds the others again, so a stopped run resumes where it left off
    with no day missing or doubled, and recent months gain the days that have
    matured since. ``stop_after`` ends the run after that many months.
    """
    root = dataset_table(spark, data_dir, BACKFILL_TABLE)
    data_path, ledger_path = f"{root}/data", f"{root}/ledger"
    subs = read_input(spark, data_dir, "subscriptions", ("start_ts",))
    ts_type = subs.schema["start_ts"].dataType
    last = subs.agg(F.max(dates.local_date("start_ts", ts_type, spec.time_zone)).alias("d")).first()["d"]
    months = _months(spec.train_start, last) if last else []
    fs, ledger = hadoop_fs(spark, ledger_path)
    done = {r["month"] for r in spark.read.schema("month date").parquet(ledger_path).collect()} if fs.exists(ledger) else set()
    arrived = read_input(spark, data_dir, "snapshots", ("partition_dt",)).agg(F.max("partition_dt").alias("d")).first()["d"]
    inputs = read_inputs(spark, data_dir)
    built = 0
    for month in months:
        if month in done:
            continue
        if stop_after is not None and built >= stop_after:
            break
        end = _months(month, month)[0]
        end = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        daily = CohortPipeline(inputs, spec, max(month, spec.train_start), end).daily()
        overwrite_partitions(daily.withColumn("month", F.lit(month)), data_path, ("month",))
        if arrived and arrived > end + dt.timedelta(days=spec.snapshot_offset):
            spark.createDataFrame([(month,)], "month date").write.mode("append").parquet(ledger_path)
        built += 1
    if not months:
        return spark.createDataFrame([], "month date, n_days bigint")
    table = spark.read.schema(
        "yr int, wk_of_yr int, day_of_wk int, start_dt date, pct_save_in_mo1 double, "
        "pct_erp_in_mo1 double, pct_crossplatform_in_mo1 double, pct_ck_start double, "
        "pct_monthly_start double, pct_wau double, period string, month date"
    ).parquet(data_path)
    return table.groupBy("month").agg(F.count(F.lit(1)).alias("n_days"))


def backfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table written by :func:`feature_backfill_resumable`, without its month column."""
    root = dataset_table(spark, data_dir, BACKFILL_TABLE)
    return spark.read.parquet(f"{root}/data").drop("month")
