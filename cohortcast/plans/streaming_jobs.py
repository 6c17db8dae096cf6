"""Streaming jobs over the inputs landed in the order of their arrival days."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.plans.input_reports import _subscriber_texts
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import hadoop_fs
from cohortcast.sources.tables import read_input
from cohortcast.spec import DEFAULT_SPEC, CohortSpec
from cohortcast.streaming.incremental import (
    SNAPSHOT_COLUMNS,
    VIEW_COLUMNS,
    ActivationStream,
    ViewActivityStream,
    file_stream,
)

STREAM_SOURCES = "stream_arrivals"


def land_stream_source(spark: SparkSession, data_dir: str, name: str, columns: tuple[str, ...]) -> str:
    """Land an input as files that each hold a range of arrival days; returns their folder.

    The streams read these files. The first run lands everything, later runs
    append only rows that the input has gained since, repeats counted, so a
    stream sees every row once.
    """
    path = f"{dataset_table(spark, data_dir, STREAM_SOURCES)}/{name}"
    rows = read_input(spark, data_dir, name, columns)
    fs, done = hadoop_fs(spark, f"{path}/_SUCCESS")
    if fs.exists(done):
        rows = _gained_rows(rows, spark.read.schema(rows.schema).parquet(path)).checkpoint(eager=True)
        if rows.isEmpty():
            return path
        mode = "append"
    else:
        mode = "overwrite"
    started = int(time.time() * 1000)
    rows.repartitionByRange("partition_dt", "user_id").write.mode(mode).parquet(path)
    _age_by_name(spark, path, started)
    return path


def _age_by_name(spark: SparkSession, path: str, since: int) -> None:
    """Give files written ``since`` then ages in the order of their names: a stream takes the oldest first."""
    fs, folder = hadoop_fs(spark, path)
    fresh = [s.getPath() for s in fs.listStatus(folder) if s.getModificationTime() >= since]
    parts = sorted((p for p in fresh if p.getName().startswith("part-")), key=lambda p: p.getName())
    for i, part in enumerate(parts):
        fs.setTimes(part, since + i, -1)


def _gained_rows(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Rows of the input that are not landed yet; only arrival days whose row counts differ are compared.

    If none differs, as when nothing has arrived since, no row is read again.
    """
    have = landed.groupBy(F.col("partition_dt").alias("_day")).agg(F.count(F.lit(1)).alias("_landed"))
    counts = rows.groupBy("partition_dt").agg(F.count(F.lit(1)).alias("_rows"))
    differ = counts.join(have, F.col("partition_dt").eqNullSafe(F.col("_day")), "left").where(
        ~F.col("_rows").eqNullSafe(F.col("_landed"))
    )
    days = [r["partition_dt"] for r in differ.select("partition_dt").collect()]
    if not days:
        return rows.limit(0)
    changed = F.col("partition_dt").isin([d for d in days if d is not None])
    if None in days:
        changed = changed | F.col("partition_dt").isNull()
    return rows.where(changed).exceptAll(landed.select(*rows.columns).where(changed))


def _activation_stream(spark: SparkSession, data_dir: str, spec: CohortSpec) -> ActivationStream:
    views = land_stream_source(spark, data_dir, "page_views", VIEW_COLUMNS)
    snaps = land_stream_source(spark, data_dir, "snapshots", SNAPSHOT_COLUMNS)
    stream = ActivationStream(
        spark,
        read_input(spark, data_dir, "subscriptions"),
        read_input(spark, data_dir, "plans"),
        dataset_table(spark, data_dir, "activation_by_month"),
        spec,
    )
    stream.run(
        file_stream(spark, views, "page_views", VIEW_COLUMNS),
        file_stream(spark, snaps, "snapshots", SNAPSHOT_COLUMNS),
    )
    return stream


def streaming_member_activation(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Member activation kept current from the page-view and snapshot streams."""
    return _activation_stream(spark, data_dir, spec).members()


def streaming_daily_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily feature table kept current from the page-view and snapshot streams."""
    return _activation_stream(spark, data_dir, spec).daily()


def streaming_daily_view_activity(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily traffic kept current from the page-view stream, late rows included."""
    views = land_stream_source(spark, data_dir, "page_views", VIEW_COLUMNS)
    stream = ViewActivityStream(
        spark, _subscriber_texts(spark, data_dir), dataset_table(spark, data_dir, "view_activity_by_day")
    )
    stream.run(file_stream(spark, views, "page_views", VIEW_COLUMNS))
    return stream.table()
