"""Studies of members: what activation goes with, what moves it, and what it owes to its definition."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import cohort as C
from cohortcast.operators.features import CohortPipeline, all_start_dates
from cohortcast.operators.util import safe_ratio, with_scalars
from cohortcast.sources.tables import date_range_filter, read_input, read_inputs
from cohortcast.spec import DEFAULT_SPEC, PERIODS, CohortSpec

#: Days of a span after the first 28 days of a membership.
SPAN = 28
#: Last day, from the start date, of a member's first week.
FIRST_WEEK = 6


def _pipeline(spark: SparkSession, data_dir: str, spec: CohortSpec) -> CohortPipeline:
    return all_start_dates(read_inputs(spark, data_dir), spec)


def _monthly(spec: CohortSpec):
    return F.coalesce(F.col("billing_frequency") == spec.monthly_billing, F.lit(False))


def retention_after_activation(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of activated and other members who return in each 28-day span after their first 28 days.

    A span counts for a member only once page views reach its last day. Members
    are counted by their number of complete spans before those are listed, and
    page views are reduced to days of users before they are joined.
    """
    members = _pipeline(spark, data_dir, spec).member_weeks.select(
        *C.MEMBER_KEYS, C.activation_flag(F.col("active_weeks"), spec).alias("activated"))
    views = read_input(spark, data_dir, "page_views", ("user_id", "view_dt"))
    last = views.agg(F.max("view_dt").alias("last"))
    complete = F.floor((F.datediff("last", "start_dt") - (SPAN - 1)) / SPAN).cast("int")
    members = with_scalars(members, last).withColumn("spans", complete).where("spans >= 1").drop("last")
    listed = members.groupBy("activated", "spans").agg(F.count(F.lit(1)).alias("n")).withColumn("span", F.explode(F.sequence(F.lit(1), "spans")))
    totals = listed.groupBy("activated", "span").agg(F.sum("n").alias("members"))

    days = views.where(F.col("user_id").isNotNull() & (F.col("view_dt") >= F.lit(spec.train_start))).distinct()
    days = days.withColumnRenamed("user_id", "viewer")
    seen = members.join(days, F.col("user_id").cast("string") == F.col("viewer"))
    seen = seen.withColumn("span", F.floor(F.datediff("view_dt", "start_dt") / SPAN).cast("int")).where("span between 1 and spans")
    returned = seen.select(*C.MEMBER_KEYS, "activated", "span").distinct().groupBy("activated", "span").agg(F.count(F.lit(1)).alias("returned"))
    return totals.join(returned, ["activated", "span"], "left").select(
        "activated", "span", "members", F.coalesce("returned", F.lit(0).cast("long")).alias("returned"),
        (F.coalesce("returned", F.lit(0)) / F.col("members")).alias("share"))


def first_week_page_activation(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """For each page read in members' first week, how often its readers become active, and how often all others do.

    The others' rate comes from the totals less the page's readers, so members
    and pages are never paired.
    """
    members = _pipeline(spark, data_dir, spec).member_weeks.select(
        *C.MEMBER_KEYS, C.activation_flag(F.col("active_weeks"), spec).alias("activated"))
    views = read_input(spark, data_dir, "page_views", ("user_id", "partition_dt", "page_path"))
    views = views.where(date_range_filter("partition_dt", spec.train_start, None) & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("viewer"), "partition_dt", F.substring_index("page_path", "?", 1).alias("page")).where("page is not null").distinct()
    early = F.datediff("partition_dt", "start_dt").between(spec.window_first_day, FIRST_WEEK)
    reads = members.join(views, (F.col("user_id").cast("string") == F.col("viewer")) & early).select(*C.MEMBER_KEYS, "activated", "page").distinct()
    counts = [F.count(F.lit(1)).alias("readers"), F.sum("activated").cast("long").alias("activated")]
    readers = reads.select(*C.MEMBER_KEYS, "activated").distinct().agg(*counts).withColumnsRenamed({"readers": "all_readers", "activated": "all_activated"})
    return with_scalars(reads.groupBy("page").agg(*counts), readers).select(
        "page", "readers", "activated", (F.col("activated") / F.col("readers")).alias("reader_rate"),
        safe_ratio(F.col("all_activated") - F.col("activated"), F.col("all_readers") - F.col("readers")).alias("other_rate"))


def matched_control_rates(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Activation of later cohorts against earlier members alike in product, billing, weekday and week of the year.

    Both sides are counted by these attributes before they are matched.
    """
    day = F.col("start_dt")
    alike = ["entitlement", "monthly", "day_of_wk", "wk_of_yr"]
    rows = _pipeline(spark, data_dir, spec).activation.groupBy(
        "start_dt", "entitlement", _monthly(spec).alias("monthly"), dates.day_of_week(day).alias("day_of_wk"), dates.sunday_week(day).alias("wk_of_yr"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("activated").alias("a"))
    controls = rows.where(day <= F.lit(spec.train_end)).groupBy(*alike).agg((F.sum("a") / F.sum("n")).alias("rate"))
    study = rows.where(day >= F.lit(spec.validation_start)).join(controls, alike, "left")
    matched = F.col("rate").isNotNull()
    over = lambda value: F.sum(F.when(matched, value))
    daily = study.groupBy("start_dt").agg(
        F.sum("n").alias("members"), F.coalesce(over(F.col("n")), F.lit(0)).cast("long").alias("matched"),
        over(F.col("a")).alias("a"), over(F.col("rate") * F.col("n")).alias("expected"))
    return daily.select(
        "start_dt", dates.period_of(day, spec).alias("period"), "members", "matched",
        safe_ratio(F.col("a"), F.col("matched")).alias("actual"), safe_ratio(F.col("expected"), F.col("matched")).alias("control_rate"),
    ).withColumn("lift_points", (F.col("actual") - F.col("control_rate")) * 100)


def activation_change_drivers(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Each month's change in activation, split by segment into changed rates and a changed mix of members."""
    cells = _pipeline(spark, data_dir, spec).activation.groupBy(
        dates.month_start(F.col("start_dt")).alias("month"), "entitlement", _monthly(spec).alias("monthly"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("activated").alias("a"))
    months = cells.groupBy("month").agg(F.sum("n").alias("month_n"), F.sum("a").alias("month_a"))
    by_month = Window.orderBy("month")  # over the months
    months = months.select("month", "month_n", "month_a", *[F.lag(c).over(by_month).alias(f"last_{c}") for c in ("month", "month_n", "month_a")])
    months = months.where("last_month is not null")
    now = cells.select("month", "entitlement", "monthly", "n", "a", F.lit(0).alias("last_n"), F.lit(0).alias("last_a"))
    before = cells.withColumnRenamed("month", "last_month").join(months.select("month", "last_month"), "last_month").select(
        "month", "entitlement", "monthly", F.lit(0), F.lit(0), "n", "a")
    pairs = now.union(before).groupBy("month", "entitlement", "monthly").agg(*[F.sum(c).alias(c) for c in ("n", "a", "last_n", "last_a")]).join(months, "month")

    share, last_share = F.col("n") / F.col("month_n"), F.col("last_n") / F.col("last_month_n")
    rate, last_rate = safe_ratio(F.col("a"), F.col("n")), safe_ratio(F.col("last_a"), F.col("last_n"))
    known, last_known = F.coalesce(rate, last_rate), F.coalesce(last_rate, rate)
    overall = (F.col("month_a") / F.col("month_n") + F.col("last_month_a") / F.col("last_month_n")) / 2
    return pairs.select(
        "month", "entitlement", "monthly", F.col("n").alias("members"), share.alias("share"), rate.alias("rate"),
        ((known - last_known) * (share + last_share) / 2 * 100).alias("rate_points"),
        ((share - last_share) * ((known + last_known) / 2 - overall) * 100).alias("mix_points"))


def activation_definition_check(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The activation rate of each period under every combination of the study's counting choices and their alternatives.

    One pass over each member's views serves all of them: a set of weeks for
    each clock and kind of week, and whether a view lies in each clock's window.
    """
    inputs = read_inputs(spark, data_dir)
    pipeline = all_start_dates(inputs, spec)
    last = inputs.page_views.agg(F.max("partition_dt").alias("last"))
    members = with_scalars(pipeline.cohort.where("user_id is not null").select(*C.MEMBER_KEYS).distinct(), last)
    members = members.where(F.date_add("start_dt", spec.window_last_day) <= F.col("last")).drop("last")
    views = inputs.page_views.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("viewer"), "partition_dt", "view_dt").distinct()
    views = views.where(F.greatest("partition_dt", "view_dt") >= F.lit(spec.train_start))

    arrived, viewed = F.datediff("partition_dt", "start_dt"), F.datediff("view_dt", "start_dt")
    clocks = {"mixed": (arrived, viewed), "view": (viewed, viewed), "arrival": (arrived, arrived)}
    weeks = {"uneven": dates.tenure_week, "even": lambda d: (F.floor(d / 7) + 1).cast("int")}
    within = {clock: day.between(spec.window_first_day, spec.window_last_day) for clock, (day, _) in clocks.items()}
    joined = members.join(views, (F.col("user_id").cast("string") == F.col("viewer")) & reduce(lambda a, b: a | b, within.values()), "left")
    own = joined.groupBy(*C.MEMBER_KEYS).agg(
        *[F.max(F.coalesce(inside, F.lit(False))).alias(f"{clock}_visitors") for clock, inside in within.items()],
        *[(F.size(F.collect_set(F.when(within[clock], week(clocks[clock][1])))) == spec.required_weeks).alias(f"{clock}_{kind}")
          for clock in clocks for kind, week in weeks.items()])
    taken = inputs.snapshots.select(F.col("user_id").alias("_user"), F.date_sub("partition_dt", spec.snapshot_offset).alias("_start")).distinct()
    own = own.join(taken, (F.col("user_id") == F.col("_user")) & (F.col("start_dt") == F.col("_start")), "left").withColumn("required", F.col("_user").isNotNull())

    everyone = F.lit(True)
    choices = list(product(clocks, weeks, ("visitors", "all"), ("required", "ignored")))
    counts = []
    for i, (clock, kind, population, snapshot) in enumerate(choices):
        counted = (F.col(f"{clock}_visitors") if population == "visitors" else everyone) & (F.col("required") if snapshot == "required" else everyone)
        counts += [F.count_if(counted).alias(f"m{i}"), F.count_if(counted & F.col(f"{clock}_{kind}")).alias(f"a{i}")]
    daily = own.groupBy(dates.period_of(F.col("start_dt"), spec).alias("period")).agg(*counts)
    periods = spark.createDataFrame([(p,) for p in PERIODS], "period string").join(daily, "period", "left")
    row = lambda i, c: F.struct(
        *[F.lit(v).alias(n) for n, v in zip(("clock", "weeks", "population", "snapshot"), c)],
        *[F.coalesce(f"{k}{i}", F.lit(0)).cast("long").alias(n) for k, n in (("m", "members"), ("a", "activated"))])
    rate = safe_ratio(F.col("activated"), F.col("members"))
    return periods.select(
        "period", safe_ratio(F.col("a0"), F.col("m0")).alias("own"), F.explode(F.array(*[row(i, c) for i, c in enumerate(choices)])).alias("r"),
    ).select("period", "r.*", "own").withColumn("rate", rate).withColumn("diff_points", (F.col("rate") - F.col("own")) * 100).drop("own")
