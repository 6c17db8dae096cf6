"""Input quality and traffic reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators.util import with_scalars
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import overwrite_partitions
from cohortcast.sources.tables import INPUT_SCHEMAS, read_input
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

DECIMAL_ID = r"^(0|[1-9][0-9]*)$"


def input_quality_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows per column of the four inputs.

    Every declared column is required here, so a missing or mistyped column
    fails the run before anything is counted.
    """
    parts = []
    for name, schema in INPUT_SCHEMAS.items():
        cols = tuple(f.name for f in schema.fields)
        df = read_input(spark, data_dir, name, cols)
        stats = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count(F.col(c)).alias(f"nn_{c}") for c in cols],
            *[F.count_distinct(F.col(c)).alias(f"nd_{c}") for c in cols],
        )
        whole = df.distinct().agg(F.count(F.lit(1)).alias("n_whole"))
        stats = with_scalars(stats, whole)
        stacked = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("n_rows") - F.col(f"nn_{c}")).alias("n_null"),
                F.col(f"nd_{c}").alias("n_distinct"),
            )
            for c in cols
        ])).alias("s")
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "n_rows",
            (F.col("n_rows") - F.col("n_whole")).alias("repeated_rows"), stacked,
        ).select(
            "table_name", "s.column_name", "n_rows", "s.n_null", "s.n_distinct", "repeated_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_page_view_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Distribution of days between a page view and the partition it arrived in."""
    pv = read_input(spark, data_dir, "page_views", ("partition_dt", "view_dt"))
    lag = pv.groupBy(F.datediff("partition_dt", "view_dt").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    total = pv.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(lag, total).select(
        "lag_days", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def plan_conflicts(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Subscriptions with repeated or disagreeing plan rows."""
    plans = read_input(spark, data_dir, "plans")
    g = plans.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct("platform", "billing_frequency"))).cast("long").alias("n_distinct"),
    ).where(F.col("n_rows") > 1)
    return g.withColumn("kind", F.when(F.col("n_distinct") == 1, "repeat").otherwise("conflict"))


def unmatched_plans(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Subscriptions without a plan row and plan subscriber ids without a subscription."""
    subs = read_input(spark, data_dir, "subscriptions", ("subscriber_id",))
    plans = read_input(spark, data_dir, "plans", ("subscriber_id",))
    plan_ids = plans.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("n_rows"))
    no_plan = subs.join(plan_ids, "subscriber_id", "left_anti").select(
        F.lit("no_plan").alias("side"), "subscriber_id", F.lit(1).cast("long").alias("n_rows")
    )
    no_sub = plan_ids.join(subs, "subscriber_id", "left_anti").select(
        F.lit("no_subscription").alias("side"), "subscriber_id", "n_rows"
    )
    return no_plan.unionByName(no_sub)


def duplicate_snapshot_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """User-days with more than one snapshot row, repeats versus disagreements."""
    snaps = read_input(spark, data_dir, "snapshots")
    g = snaps.groupBy("user_id", "partition_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct("save", "erp", "crossplatform"))).cast("long").alias("n_versions"),
    ).where(F.col("n_rows") > 1)
    return g.withColumn("conflicting", F.col("n_versions") > 1)


def view_user_kind(user_id) -> "F.Column":
    """'null', 'decimal' (canonical unsigned decimal text) or 'other'."""
    return (
        F.when(user_id.isNull(), "null")
        .when(user_id.rlike(DECIMAL_ID), "decimal")
        .otherwise("other")
    )


def unmatched_view_user_ids(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Page views by kind of user id; only canonical decimal text can match a subscriber."""
    pv = read_input(spark, data_dir, "page_views", ("user_id",))
    return pv.groupBy(view_user_kind(F.col("user_id")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_distinct")
    )


def heavy_viewers_top100(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The hundred user ids with most page views.

    Counting is a map-side partial aggregate per user and day, so a hot
    account never lands in one task as raw rows; the top 100 is taken per
    partition and merged.
    """
    pv = read_input(spark, data_dir, "page_views", ("user_id", "view_dt"))
    per_day = pv.where(F.col("user_id").isNotNull()).groupBy("user_id", "view_dt").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_views"), F.count("view_dt").alias("active_days")
    )
    top = per_user.orderBy(F.col("n_views").desc(), F.col("user_id").asc()).limit(100)
    total = pv.agg(F.count(F.lit(1)).alias("_total"))
    # The ranking window runs over at most 100 rows.
    w = Window.orderBy(F.col("n_views").desc(), F.col("user_id").asc())
    return with_scalars(top, total).select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id", "n_views", "active_days",
        (F.col("n_views") / F.col("_total")).alias("share"),
    )


def _subscriber_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    subs = read_input(spark, data_dir, "subscriptions", ("user_id",))
    return subs.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), F.lit(True).alias("_is_sub")
    ).distinct()


def daily_view_activity(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Page views, distinct viewers and distinct subscriber viewers per view day."""
    pv = read_input(spark, data_dir, "page_views", ("user_id", "view_dt"))
    per_user_day = pv.where(F.col("view_dt").isNotNull()).groupBy("view_dt", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    marked = per_user_day.join(_subscriber_texts(spark, data_dir), "user_id", "left")
    return marked.groupBy("view_dt").agg(
        F.sum("n").cast("long").alias("n_views"),
        F.count("user_id").alias("viewers"),
        F.count(F.when(F.col("_is_sub"), F.lit(1))).alias("subscriber_viewers"),
    )


def approx_daily_unique_viewers(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact page views and HyperLogLog distinct viewers per view day, in one pass."""
    pv = read_input(spark, data_dir, "page_views", ("user_id", "view_dt"))
    return pv.where(F.col("view_dt").isNotNull()).groupBy("view_dt").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.approx_count_distinct("user_id", 0.01).alias("approx_viewers"),
    )


def approx_monthly_unique_viewers(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate distinct viewers and subscriber viewers per month of view day.

    All viewers are sketched straight from the page views. Subscriber viewers
    need a join with subscriber ids, so views are first reduced to one row per
    month and viewer, which also spreads a hot account over months.
    """
    pv = read_input(spark, data_dir, "page_views", ("user_id", "view_dt"))
    pv = pv.where(F.col("view_dt").isNotNull()).withColumn(
        "month", dates.month_start(F.col("view_dt"))
    )
    everyone = pv.groupBy("month").agg(F.approx_count_distinct("user_id", 0.01).alias("approx_viewers"))
    per_month_user = pv.where(F.col("user_id").isNotNull()).groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    subs = per_month_user.join(_subscriber_texts(spark, data_dir), "user_id", "inner").groupBy("month").agg(
        F.approx_count_distinct("user_id", 0.01).alias("approx_subscriber_viewers")
    )
    return everyone.join(subs, "month", "left").select(
        "month", "approx_viewers",
        F.coalesce(F.col("approx_subscriber_viewers"), F.lit(0).cast("long")).alias("approx_subscriber_viewers"),
    )


PAGE_VIEW_TABLE = "page_views_by_arrival_day"


def partitioned_page_views_load(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Land raw page views partitioned by arrival day and report what each partition holds.

    The input is validated against the declared schema first. Partitions
    present in the input replace their earlier copies; a rerun never doubles.
    Rows are gathered by day before they are written, so a task sorts a few
    days' rows at a time and a day has few files, however large the input.
    """
    cols = tuple(f.name for f in INPUT_SCHEMAS["page_views"].fields)
    pv = read_input(spark, data_dir, "page_views", cols)
    target = dataset_table(spark, data_dir, PAGE_VIEW_TABLE)
    overwrite_partitions(pv.hint("rebalance", "partition_dt"), target, ("partition_dt",))
    landed = spark.read.schema(pv.schema).parquet(target)
    written = landed.join(pv.select("partition_dt").distinct(), "partition_dt", "left_semi")
    return written.groupBy("partition_dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("user_id").isNull().cast("long")).alias("n_null_user"),
        F.count_distinct("user_id").alias("n_distinct_user"),
    )
