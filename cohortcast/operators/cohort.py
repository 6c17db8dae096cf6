"""Cohort membership, 28-day page-view windows, tenure weeks and day-28 snapshots.

The pipeline is four joins and two aggregations, written so that Catalyst can
prune and push down everything it can:

* the start-date filter is mirrored by a coarse UTC bound on ``start_ts`` that
  parquet can use, because the time-zone conversion itself cannot be pushed;
* page views and snapshots are bounded by partition date to the reach of the
  requested start dates;
* page views are reduced to one row per (user, arrival day, view day) with a
  count *before* they meet the cohort. The partial aggregate runs map-side, so
  a shared household account that produces a large share of all views becomes
  a few rows per day before anything is shuffled by user;
* the snapshot join uses ``partition_dt = start_dt + 28`` as an equi-join key
  instead of a residual ``datediff`` filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.sources.tables import date_range_filter
from cohortcast.spec import CohortSpec

MEMBER_KEYS = ("entitlement", "platform", "billing_frequency", "user_id", "start_dt")


def _add_days(d: dt.date | None, days: int) -> dt.date | None:
    return None if d is None else d + dt.timedelta(days=days)


def eligible_subscriptions(
    subscriptions: DataFrame,
    spec: CohortSpec,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Subscriptions to the studied products with a local start date in range.

    Entitlements are compared exactly, so differently cased or padded values
    are not eligible. Columns: subscriber_id, user_id, entitlement, start_dt.
    """
    ts_type = subscriptions.schema["start_ts"].dataType
    cond = F.col("entitlement").isin(list(spec.entitlements)) & F.col("start_ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("start_ts") >= dates.instant_lower_bound(start, ts_type))
    if end is not None:
        cond = cond & (F.col("start_ts") < dates.instant_upper_bound(end, ts_type))
    out = subscriptions.where(cond).select(
        "subscriber_id",
        "user_id",
        "entitlement",
        dates.local_date("start_ts", ts_type, spec.time_zone).alias("start_dt"),
    )
    return out.where(date_range_filter("start_dt", start, end))


def subscriber_cohort(
    subscriptions: DataFrame,
    plans: DataFrame,
    spec: CohortSpec,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Eligible subscriptions paired with each of their plan rows on the studied platform.

    A repeated plan row yields a repeated pair; a subscription without such a
    plan row yields nothing.
    """
    subs = eligible_subscriptions(subscriptions, spec, start, end)
    ios = plans.where(F.col("platform") == F.lit(spec.platform)).select(
        "subscriber_id", "platform", "billing_frequency"
    )
    return subs.join(ios, "subscriber_id", "inner").select(
        "subscriber_id", "user_id", "entitlement", "start_dt", "platform", "billing_frequency"
    )


def view_reach(spec: CohortSpec, start: dt.date | None, end: dt.date | None) -> tuple:
    """Arrival days a page view may have to fall in the window of these start dates."""
    return _add_days(start, spec.window_first_day), _add_days(end, spec.window_last_day)


def snapshot_reach(spec: CohortSpec, start: dt.date | None, end: dt.date | None) -> tuple:
    return _add_days(start, spec.snapshot_offset), _add_days(end, spec.snapshot_offset)


def bounded_page_views(
    page_views: DataFrame,
    spec: CohortSpec,
    start: dt.date | None,
    end: dt.date | None,
    floor: dt.date | None = None,
) -> DataFrame:
    lo, hi = view_reach(spec, start, end)
    if floor is not None and (lo is None or floor > lo):
        lo = floor
    return page_views.where(date_range_filter("partition_dt", lo, hi))


def daily_view_counts(page_views: DataFrame) -> DataFrame:
    """Page views reduced to (user_id, partition_dt, view_dt, n_views).

    Repeated rows add to ``n_views``. Views without a user id can match no
    subscriber and are dropped here, before the shuffle.
    """
    return (
        page_views.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "partition_dt", "view_dt")
        .agg(F.count(F.lit(1)).alias("n_views"))
    )


def _window_join(cohort: DataFrame, views: DataFrame, spec: CohortSpec) -> DataFrame:
    """Join cohort rows to views of the same user text arriving in the 28-day window.

    Users are matched by period, each as long as the window. A window touches
    two periods at most and a view lies in one, so no match is lost or doubled,
    and the views of a shared account spread over as many tasks as periods.
    """
    first, last = spec.window_first_day, spec.window_last_day

    def period(day):
        return F.floor(F.unix_date(day) / F.lit(last - first + 1))

    c = cohort.withColumns({
        "_user_text": F.col("user_id").cast("string"),
        "_period": F.explode(F.sequence(
            period(F.date_add("start_dt", first)), period(F.date_add("start_dt", last))
        )),
    })
    v = views.withColumnRenamed("user_id", "_view_user").withColumn("_view_period", period(F.col("partition_dt")))
    arrival = F.datediff(v["partition_dt"], c["start_dt"])
    cond = (c["_user_text"] == v["_view_user"]) & (c["_period"] == v["_view_period"]) & arrival.between(first, last)
    # A merge join holds the matches of its right side in memory: a user's few starts, not all their views.
    return v.join(c, cond, "inner").drop("_user_text", "_view_user", "_period", "_view_period")


def window_page_views(
    cohort: DataFrame, page_views: DataFrame, spec: CohortSpec
) -> DataFrame:
    """Every raw page view in a cohort pair's window, tagged with tenure day and week."""
    joined = _window_join(
        cohort.select("subscriber_id", "user_id", "start_dt"),
        page_views.where(F.col("user_id").isNotNull()).select("user_id", "partition_dt", "view_dt"),
        spec,
    )
    view_day = F.datediff("view_dt", "start_dt")
    return joined.select(
        "subscriber_id",
        "user_id",
        "start_dt",
        "partition_dt",
        "view_dt",
        F.datediff("partition_dt", "start_dt").alias("arrival_day"),
        view_day.alias("view_day"),
        dates.tenure_week(view_day).alias("week"),
    )


def member_window_views(
    cohort: DataFrame, view_counts: DataFrame, spec: CohortSpec
) -> DataFrame:
    """Distinct members joined to their pre-counted window views, with tenure weeks.

    Identical cohort pairs merge into one member before the join, so each page
    view counts once per member.
    """
    members = cohort.select(*MEMBER_KEYS).distinct()
    joined = _window_join(members, view_counts, spec)
    return joined.withColumn(
        "week", dates.tenure_week(F.datediff("view_dt", "start_dt"))
    )


def member_weeks(window_views: DataFrame, spec: CohortSpec) -> DataFrame:
    """One row per member with its distinct tenure weeks, views and visit days.

    The distinct sets are bounded by the window (a few weeks, a few dozen
    days), so ``collect_set`` stays small and avoids a second shuffle.
    """
    week = F.col("week")
    flags = [
        F.max(F.when(week == k, 1).otherwise(0)).cast("int").alias(f"week{k}")
        for k in range(1, spec.required_weeks + 1)
    ]
    outside = F.when((week < 1) | (week > spec.required_weeks), week)
    return window_views.groupBy(*MEMBER_KEYS).agg(
        F.size(F.collect_set("week")).cast("long").alias("active_weeks"),
        F.sum("n_views").cast("long").alias("n_views"),
        F.size(F.collect_set("view_dt")).cast("long").alias("visit_days"),
        *flags,
        F.size(F.collect_set(outside)).cast("long").alias("other_weeks"),
    )


def day28_snapshots(
    keyed: DataFrame, snapshots: DataFrame, spec: CohortSpec, how: str = "inner"
) -> DataFrame:
    """Attach each snapshot row taken exactly ``snapshot_offset`` days after start.

    ``keyed`` needs user_id and start_dt. Repeated snapshot rows each give a row.
    """
    s = snapshots.select(
        F.col("user_id").alias("_snap_user"),
        F.col("partition_dt").alias("_snap_dt"),
        "save",
        "erp",
        "crossplatform",
    )
    k = keyed.withColumn("_due_dt", F.date_add("start_dt", spec.snapshot_offset))
    cond = (k["user_id"] == s["_snap_user"]) & (k["_due_dt"] == s["_snap_dt"])
    return k.join(s, cond, how).drop("_snap_user", "_snap_dt", "_due_dt")


def activation_flag(active_weeks, spec: CohortSpec):
    return F.when(active_weeks == spec.required_weeks, 1).otherwise(0).cast("int")


def member_activation_rows(
    weeks: DataFrame, snapshots: DataFrame, spec: CohortSpec
) -> DataFrame:
    """Members with their activation flag and day-28 behaviour snapshot."""
    joined = day28_snapshots(
        weeks.select(*MEMBER_KEYS, "active_weeks"), snapshots, spec
    )
    return joined.select(
        "start_dt",
        "user_id",
        "entitlement",
        "platform",
        "billing_frequency",
        "active_weeks",
        activation_flag(F.col("active_weeks"), spec).alias("activated"),
        "save",
        "erp",
        "crossplatform",
    )


def flag_at_least_one(c):
    """1 when the value is at least 1, else 0; NULL gives 0."""
    return F.when(c >= 1, 1).otherwise(0)
