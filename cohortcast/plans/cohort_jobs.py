"""Jobs that build cohort membership, activation and the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import cohort as C
from cohortcast.operators.features import (
    FEATURE_COLUMNS,
    CohortPipeline,
    all_start_dates,
    period_pipeline,
)
from cohortcast.operators.util import date_spine, open_spine
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import publish, read_published
from cohortcast.sources.tables import read_input, read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

FEATURE_TABLE = "daily_cohort_features"


def _pipeline(spark: SparkSession, data_dir: str, spec: CohortSpec) -> CohortPipeline:
    return all_start_dates(read_inputs(spark, data_dir), spec)


def subscription_local_dates(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Every subscription with its New York wall-clock start, local date and UTC date."""
    subs = read_input(spark, data_dir, "subscriptions", ("subscriber_id", "start_ts"))
    ts_type = subs.schema["start_ts"].dataType
    return subs.select(
        "subscriber_id",
        dates.local_wall_clock("start_ts", ts_type, spec.time_zone).alias("start_local"),
        dates.local_date("start_ts", ts_type, spec.time_zone).alias("start_dt"),
        dates.utc_date("start_ts", ts_type).alias("utc_dt"),
    )


def start_date_calendar(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Calendar features of each distinct local start date."""
    days = (
        subscription_local_dates(spark, data_dir, spec)
        .select("start_dt")
        .where(F.col("start_dt").isNotNull())
        .distinct()
    )
    d = F.col("start_dt")
    return days.select(
        "start_dt",
        dates.calendar_year(d).alias("yr"),
        dates.sunday_week(d).alias("wk_of_yr"),
        dates.day_of_week(d).alias("day_of_wk"),
        dates.week_start(d).alias("week_start"),
    )


def subscriber_cohort(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Eligible iOS subscriptions to the studied products with their local start date."""
    return _pipeline(spark, data_dir, spec).cohort


def window_page_views(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw page views in each cohort pair's 28-day window, with tenure day and week."""
    p = _pipeline(spark, data_dir, spec)
    return C.window_page_views(p.cohort, p.page_views, spec)


def member_active_weeks(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct active tenure weeks and window views per cohort member."""
    return _pipeline(spark, data_dir, spec).member_weeks.select(
        *C.MEMBER_KEYS, "active_weeks", "n_views"
    )


def member_week_flags(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Which of the four tenure weeks each member visited, and weeks outside them."""
    return _pipeline(spark, data_dir, spec).member_weeks.select(
        *C.MEMBER_KEYS, "week1", "week2", "week3", "week4", "other_weeks", "active_weeks"
    )


def member_day28_behaviour(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Snapshot rows exactly 28 days after each eligible user's start date."""
    p = _pipeline(spark, data_dir, spec)
    keyed = p.cohort.select("user_id", "start_dt").distinct()
    joined = C.day28_snapshots(keyed, p.snapshots, spec)
    return joined.select(
        "user_id",
        "start_dt",
        "save",
        "erp",
        "crossplatform",
        C.flag_at_least_one(F.col("save")).cast("int").alias("save_flag"),
        C.flag_at_least_one(F.col("erp")).cast("int").alias("erp_flag"),
    )


def member_activation(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Visiting members with active weeks, activation flag and day-28 snapshot."""
    return _pipeline(spark, data_dir, spec).activation


def build_daily_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The lazy daily feature table over every start date from the first training day."""
    return _pipeline(spark, data_dir, spec).daily()


def daily_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Flagship: build the daily feature table, publish it and return the published copy.

    Inputs are validated against their declared schemas first; the table
    replaces any earlier copy only once it is completely written.
    """
    daily = build_daily_features(spark, data_dir, spec)
    table = dataset_table(spark, data_dir, FEATURE_TABLE)
    publish(daily, table)
    return read_published(spark, table)


def _period_features(spark: SparkSession, data_dir: str, spec: CohortSpec, period: str) -> DataFrame:
    p = period_pipeline(read_inputs(spark, data_dir), spec, period)
    return p.daily(with_period=False).select(*FEATURE_COLUMNS).orderBy("yr", "wk_of_yr", "day_of_wk")


def training_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily features of the training period, partitions pruned to its reach."""
    return _period_features(spark, data_dir, spec, "train")


def validation_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily features of the hold-out period."""
    return _period_features(spark, data_dir, spec, "validation")


def scoring_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily features of every cohort from the scoring cut-off on."""
    return _period_features(spark, data_dir, spec, "score")


def cohort_date_gaps(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Days of each modelling period without a feature row, and why."""
    p = _pipeline(spark, data_dir, spec)
    daily = p.daily().select("start_dt")
    spine = (
        date_spine(spark, spec.train_start, spec.train_end, "missing_dt")
        .withColumn("period", F.lit("train"))
        .unionByName(
            date_spine(spark, spec.validation_start, spec.validation_end, "missing_dt")
            .withColumn("period", F.lit("validation"))
        )
        .unionByName(
            open_spine(daily.agg(F.max("start_dt").alias("hi")), spec.score_start, "hi", "missing_dt")
            .withColumn("period", F.lit("score"))
        )
    )
    missing = spine.join(daily, spine["missing_dt"] == daily["start_dt"], "left_anti")
    starts = p.cohort.select(F.col("start_dt").alias("_pair_dt")).distinct()
    with_pairs = missing.join(starts, missing["missing_dt"] == starts["_pair_dt"], "left")
    return with_pairs.select(
        "period",
        "missing_dt",
        F.when(F.col("_pair_dt").isNull(), "no_start").otherwise("no_member").alias("reason"),
    )


def activation_funnel(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per start date, subscriptions surviving each filter and join up to activation."""
    p = _pipeline(spark, data_dir, spec)
    subs = C.eligible_subscriptions(p.inputs.subscriptions, spec, spec.train_start, None)

    def per_day(df: DataFrame, name: str, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.sum(value)
        return df.groupBy("start_dt").agg(agg.cast("long").alias(name))

    out = per_day(subs, "product_subs")
    for df, name, value in (
        (p.cohort, "ios_pairs", None),
        (p.member_weeks, "members", None),
        (p.activation, "with_snapshot", None),
        (p.activation, "activated", F.col("activated")),
    ):
        out = out.join(per_day(df, name, value), "start_dt", "left")
    return out.select(
        "start_dt",
        "product_subs",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("ios_pairs", "members", "with_snapshot", "activated")],
    )


def _from_first_training_day(df: DataFrame, spec: CohortSpec) -> DataFrame:
    return df.where(F.col("start_dt") >= F.lit(spec.train_start))


def activation_by_segment(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily activation split by product and billing frequency."""
    act = _pipeline(spark, data_dir, spec).activation
    return act.groupBy("start_dt", "entitlement", "billing_frequency").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("activated").cast("long").alias("activated"),
    ).withColumn("pct_wau", F.col("activated") / F.col("members"))


def activation_with_non_visitors(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily activation over all eligible members with a day-28 snapshot, visitors or not."""
    p = _pipeline(spark, data_dir, spec)
    members = p.cohort.where(F.col("user_id").isNotNull()).select(*C.MEMBER_KEYS).distinct()
    weeks = p.member_weeks.select(*[F.col(k).alias(f"_{k}") for k in C.MEMBER_KEYS], "active_weeks")
    same_member = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in C.MEMBER_KEYS]  # billing frequency may be null
    with_weeks = members.join(weeks, same_member, "left").select(
        *C.MEMBER_KEYS, F.coalesce("active_weeks", F.lit(0).cast("long")).alias("active_weeks")
    )
    rows = C.day28_snapshots(with_weeks, p.snapshots, spec)
    return rows.groupBy("start_dt").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(C.activation_flag(F.col("active_weeks"), spec)).cast("long").alias("activated"),
        F.avg(F.when(F.col("active_weeks") >= 1, 1.0).otherwise(0.0)).alias("visitor_share"),
    ).select(
        "start_dt", "members", "activated",
        (F.col("activated") / F.col("members")).alias("pct_wau"),
        "visitor_share",
    )


def weekly_cohort_features(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily covariates and label over Monday-week start cohorts, weighted by size."""
    from cohortcast.operators.features import weekly_features

    return weekly_features(_pipeline(spark, data_dir, spec).activation, spec)


def monthly_cohort_activation(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Member-weighted activation per calendar month with the change from the month before."""
    act = _pipeline(spark, data_dir, spec).activation
    monthly = act.groupBy(dates.month_start(F.col("start_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("activated").cast("long").alias("activated"),
    ).withColumn("pct_wau", F.col("activated") / F.col("members"))
    prev = monthly.select(
        F.add_months(F.col("month"), 1).alias("month"), F.col("pct_wau").alias("_prev")
    )
    return monthly.join(prev, "month", "left").select(
        "month", "members", "activated", "pct_wau",
        ((F.col("pct_wau") - F.col("_prev")) * 100).alias("change_points"),
    )


def tenure_week_retention(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of each day's members who visited in tenure weeks one to four."""
    weeks = _pipeline(spark, data_dir, spec).member_weeks
    daily = weeks.groupBy("start_dt").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.sum(f"week{k}").cast("long").alias(f"w{k}") for k in range(1, 5)],
    )
    long = daily.unpivot(["start_dt", "members"], [f"w{k}" for k in range(1, 5)], "wk", "visitors")
    return long.select(
        "start_dt",
        F.substring("wk", 2, 1).cast("int").alias("week"),
        "members",
        "visitors",
        (F.col("visitors") / F.col("members")).alias("share"),
    )


def visit_days_distribution(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Histogram of distinct visit days in the first 28 days, per modelling period."""
    weeks = _pipeline(spark, data_dir, spec).member_weeks
    return weeks.groupBy(
        dates.period_of(F.col("start_dt"), spec).alias("period"), "visit_days"
    ).agg(F.count(F.lit(1)).alias("members"))


def rolling_activation_7d(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Trailing seven-calendar-day member-weighted activation per start date.

    Each day's counts are spread to the seven days whose trailing window holds
    it and summed there, so the job is an equi-aggregation with no global sort.
    """
    act = _pipeline(spark, data_dir, spec).activation
    counts = act.groupBy("start_dt").agg(
        F.count(F.lit(1)).alias("m"), F.sum("activated").cast("long").alias("a")
    )
    spread = counts.select(
        F.explode(F.sequence(F.col("start_dt"), F.date_add("start_dt", 6))).alias("start_dt"), "m", "a"
    )
    rolled = spread.groupBy("start_dt").agg(
        F.sum("m").cast("long").alias("members_7d"), F.sum("a").cast("long").alias("activated_7d")
    )
    return counts.select("start_dt").join(rolled, "start_dt", "inner").select(
        "start_dt", "members_7d", "activated_7d",
        (F.col("activated_7d") / F.col("members_7d")).alias("pct_wau_7d"),
    )


def missing_day28_snapshots(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Members dropped for lack of a snapshot exactly 28 days after start, with the nearest gap."""
    p = _pipeline(spark, data_dir, spec)
    members = p.member_weeks.select(*C.MEMBER_KEYS)
    snap_days = p.inputs.snapshots.select("user_id", "partition_dt").distinct()
    due = members.withColumn("_due", F.date_add("start_dt", spec.snapshot_offset))
    missing = due.join(
        snap_days,
        (due["user_id"] == snap_days["user_id"]) & (due["_due"] == snap_days["partition_dt"]),
        "left_anti",
    )
    s = snap_days.select(F.col("user_id").alias("_u"), F.col("partition_dt").alias("_d"))
    near = missing.join(s, missing["user_id"] == s["_u"], "left")
    return near.groupBy(*C.MEMBER_KEYS).agg(
        F.min(F.abs(F.datediff(F.col("_d"), F.col("_due")))).cast("int").alias("nearest_gap")
    )


def approx_member_view_quantiles(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate quartiles and 90th percentile of window views per member, by start month."""
    weeks = _pipeline(spark, data_dir, spec).member_weeks
    q = F.percentile_approx("n_views", [0.25, 0.5, 0.75, 0.9], 10000)
    agg = weeks.groupBy(dates.month_start(F.col("start_dt")).alias("month")).agg(
        F.count(F.lit(1)).alias("members"), q.alias("_q")
    )
    return agg.select(
        "month", "members",
        *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
    )


def daily_new_subscriptions(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """New subscriptions per local start date, product and platform."""
    subs = read_input(spark, data_dir, "subscriptions", ("subscriber_id", "user_id", "entitlement", "start_ts"))
    plans = read_input(spark, data_dir, "plans", ("subscriber_id", "platform"))
    ts_type = subs.schema["start_ts"].dataType
    per_sub = plans.groupBy("subscriber_id").agg(
        (F.count_distinct("platform") + F.max(F.col("platform").isNull().cast("int"))).alias("_n"),
        F.max("platform").alias("_p"),
    ).select(
        "subscriber_id",
        F.when(F.col("_n") > 1, F.lit("mixed")).otherwise(F.col("_p")).alias("platform"),
    )
    s = subs.where(F.col("start_ts").isNotNull()).select(
        "subscriber_id", "user_id", "entitlement",
        dates.local_date("start_ts", ts_type, spec.time_zone).alias("start_dt"),
    )
    return s.join(per_sub, "subscriber_id", "left").groupBy("start_dt", "entitlement", "platform").agg(
        F.count(F.lit(1)).alias("n_subs"), F.count_distinct("user_id").alias("n_users")
    )


def resubscriber_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Users holding two or more subscriptions, each a separate cohort member."""
    subs = read_input(spark, data_dir, "subscriptions", ("user_id", "entitlement", "start_ts"))
    return (
        subs.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_subs"),
            F.min("start_ts").alias("first_start"),
            F.max("start_ts").alias("last_start"),
            F.count_distinct("entitlement").alias("n_products"),
        )
        .where(F.col("n_subs") >= 2)
    )
