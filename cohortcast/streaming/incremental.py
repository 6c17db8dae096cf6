"""Keep member activation, daily features and daily traffic current from arriving data.

Page views and snapshots arrive as file streams; subscriptions and plans are
read as tables. Each micro-batch is handled with ``foreachBatch`` in three
idempotent steps:

1. the batch's rows are written as they are to a state table, replacing the
   partition named by the batch id. A replayed batch after a restart overwrites
   exactly what it wrote before, so nothing is lost or counted twice;
2. only the start dates (or view days) that the batch's rows can reach are
   recomputed, from the state within their reach, with the same operators as
   the batch jobs: a page view arriving on day ``d`` can only change members
   who started between ``d - 27`` and ``d``, a snapshot on day ``d`` only those
   who started on ``d - 28``;
3. the recomputed dates replace their rows of the result tables.

A batch is bounded by bytes, and state files hold ranges of days as the files
that arrive do, so a stream in rough day order reads each state row a few times
at most, however long it is. No row is ever dropped for being late: a late row
simply makes its start dates be recomputed again. Progress lives in the stream
checkpoint, and after the streams are consumed the result tables equal the
batch jobs' results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators.features import CohortPipeline, daily_features
from cohortcast.sources.sinks import overwrite_partitions, publish, read_published
from cohortcast.sources.tables import INPUT_SCHEMAS, Inputs, REQUIRED_COLUMNS, date_range_filter
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

VIEW_COLUMNS = REQUIRED_COLUMNS["page_views"]
SNAPSHOT_COLUMNS = REQUIRED_COLUMNS["snapshots"]
MEMBER_SCHEMA = (
    "start_dt date, user_id long, entitlement string, platform string, billing_frequency string, "
    "active_weeks long, activated int, save long, erp long, crossplatform int, start_month date"
)


def _schema(name: str, columns: tuple[str, ...]) -> str:
    fields = {f.name: f.dataType for f in INPUT_SCHEMAS[name].fields}
    return ", ".join(f"{c} {fields[c].simpleString()}" for c in columns)


def file_stream(spark: SparkSession, path: str, name: str, columns: tuple[str, ...],
                bytes_per_trigger: int = 512 * 1024 * 1024) -> DataFrame:
    """A stream over a folder of parquet files, oldest first."""
    return (
        spark.readStream.schema(_schema(name, columns))
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(path)
    )


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _day_bounds(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    r = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return r["lo"], r["hi"]


def _replace_days(spark: SparkSession, table: str, rows: DataFrame, day: str, lo: dt.date, hi: dt.date) -> None:
    """Put ``rows`` in place of a published table's rows from ``lo`` to ``hi``."""
    kept = read_published(spark, table)
    if kept is not None:
        rows = kept.where((F.col(day) < F.lit(lo)) | (F.col(day) > F.lit(hi))).unionByName(rows)
    publish(rows, table)


class ActivationStream:
    """Member activation and daily features maintained from page-view and snapshot streams."""

    def __init__(self, spark: SparkSession, subscriptions: DataFrame, plans: DataFrame,
                 workdir: str, spec: CohortSpec = DEFAULT_SPEC):
        self.spark = spark
        self.subscriptions = subscriptions
        self.plans = plans
        self.spec = spec
        self.state = f"{workdir}/state"
        self.members_path = f"{workdir}/member_activation"
        self.daily_path = f"{workdir}/daily_cohort_features"
        self.checkpoint = f"{workdir}/_checkpoint"

    def _state(self) -> DataFrame:
        return self.spark.read.schema(
            "user_id string, partition_dt date, view_dt date, save long, erp long, crossplatform int, "
            "batch_id long, kind string"
        ).parquet(self.state)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        for kind in ("view", "snapshot"):
            rows = batch.where(F.col("kind") == kind).drop("kind")
            rows.write.mode("overwrite").parquet(f"{self.state}/batch_id={batch_id}/kind={kind}")
        written = self._state().where(F.col("batch_id") == batch_id)
        v_lo, v_hi = _day_bounds(written.where(F.col("kind") == "view"), "partition_dt")
        s_lo, s_hi = _day_bounds(written.where(F.col("kind") == "snapshot"), "partition_dt")
        ranges = []
        if v_lo is not None:
            ranges.append((v_lo - dt.timedelta(days=self.spec.window_last_day),
                           v_hi - dt.timedelta(days=self.spec.window_first_day)))
        if s_lo is not None:
            off = dt.timedelta(days=self.spec.snapshot_offset)
            ranges.append((s_lo - off, s_hi - off))
        if not ranges:
            return
        self.recompute(min(r[0] for r in ranges), max(r[1] for r in ranges))

    def recompute(self, lo: dt.date, hi: dt.date) -> None:
        """Rebuild members and daily rows from the state, for all months of the start dates ``lo`` to ``hi``."""
        lo = max(lo.replace(day=1), self.spec.train_start)
        hi = (hi.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        if hi < lo:
            return
        state = self._state()
        inputs = Inputs(
            subscriptions=self.subscriptions,
            plans=self.plans,
            page_views=state.where(F.col("kind") == "view").select(*VIEW_COLUMNS),
            snapshots=state.where(F.col("kind") == "snapshot").select(
                F.col("user_id").cast("long").alias("user_id"), *SNAPSHOT_COLUMNS[1:]
            ),
        )
        activation = CohortPipeline(inputs, self.spec, lo, hi).activation
        by_month = activation.withColumn("start_month", dates.month_start(F.col("start_dt")))
        overwrite_partitions(by_month.hint("rebalance", "start_month"), self.members_path, ("start_month",))
        daily = daily_features(self.members().where(date_range_filter("start_dt", lo, hi)), self.spec)
        _replace_days(self.spark, self.daily_path, daily, "start_dt", lo, hi)

    def run(self, views: DataFrame, snapshots: DataFrame) -> None:
        v = views.select(
            F.lit("view").alias("kind"), F.col("user_id").cast("string").alias("user_id"),
            "partition_dt", "view_dt",
            F.lit(None).cast("long").alias("save"), F.lit(None).cast("long").alias("erp"),
            F.lit(None).cast("int").alias("crossplatform"),
        )
        s = snapshots.select(
            F.lit("snapshot").alias("kind"), F.col("user_id").cast("string").alias("user_id"),
            "partition_dt", F.lit(None).cast("date").alias("view_dt"), "save", "erp", "crossplatform",
        )
        _run(v.unionByName(s), self.handle, self.checkpoint)

    def members(self) -> DataFrame:
        cols = ("start_dt", "user_id", "entitlement", "platform", "billing_frequency",
                "active_weeks", "activated", "save", "erp", "crossplatform")
        return self.spark.read.schema(MEMBER_SCHEMA).parquet(self.members_path).select(*cols)

    def daily(self) -> DataFrame:
        cols = ("yr", "wk_of_yr", "day_of_wk", "start_dt", "pct_save_in_mo1", "pct_erp_in_mo1",
                "pct_crossplatform_in_mo1", "pct_ck_start", "pct_monthly_start", "pct_wau", "period")
        return self.spark.read.parquet(self.daily_path).select(*cols)


class ViewActivityStream:
    """Daily page views, distinct viewers and subscriber viewers from the page-view stream."""

    def __init__(self, spark: SparkSession, subscriber_texts: DataFrame, workdir: str):
        self.spark = spark
        self.subscriber_texts = subscriber_texts
        self.state = f"{workdir}/state/viewer_days"
        self.result = f"{workdir}/daily_view_activity"
        self.checkpoint = f"{workdir}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # Kept as they arrive: counting first would send every row through one more shuffle.
        views = batch.where(F.col("view_dt").isNotNull()).select("view_dt", "user_id", F.lit(1).cast("long").alias("n"))
        views.write.mode("overwrite").parquet(f"{self.state}/batch_id={batch_id}")
        state = self.spark.read.schema("view_dt date, user_id string, n long, batch_id long").parquet(self.state)
        lo, hi = _day_bounds(state.where(F.col("batch_id") == batch_id), "view_dt")
        if lo is None:
            return
        per_user = state.where(date_range_filter("view_dt", lo, hi)).groupBy("view_dt", "user_id").agg(
            F.sum("n").alias("n")
        )
        marked = per_user.join(self.subscriber_texts, "user_id", "left")
        out = marked.groupBy("view_dt").agg(
            F.sum("n").cast("long").alias("n_views"),
            F.count("user_id").alias("viewers"),
            F.count(F.when(F.col("_is_sub"), F.lit(1))).alias("subscriber_viewers"),
        )
        _replace_days(self.spark, self.result, out, "view_dt", lo, hi)

    def run(self, views: DataFrame) -> None:
        _run(views.select("user_id", "view_dt"), self.handle, self.checkpoint)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.result).select("view_dt", "n_views", "viewers", "subscriber_viewers")
