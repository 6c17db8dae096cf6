"""Daily (and weekly) cohort features from member activation rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import cohort as C
from cohortcast.sources.tables import Inputs, date_range_filter
from cohortcast.spec import CohortSpec

COVARIATES = (
    "pct_save_in_mo1",
    "pct_erp_in_mo1",
    "pct_crossplatform_in_mo1",
    "pct_ck_start",
    "pct_monthly_start",
)
LABEL = "pct_wau"
CALENDAR = ("yr", "wk_of_yr", "day_of_wk")
FEATURE_COLUMNS = CALENDAR + ("start_dt",) + COVARIATES + (LABEL,)


def share(cond):
    """Share of rows where ``cond`` holds; NULL counts as not holding."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def cohort_aggregates(spec: CohortSpec) -> list:
    """The five covariates and the label, as aggregate expressions over member rows."""
    return [
        share(F.col("save") >= 1).alias("pct_save_in_mo1"),
        share(F.col("erp") >= 1).alias("pct_erp_in_mo1"),
        F.avg(F.col("crossplatform").cast("double")).alias("pct_crossplatform_in_mo1"),
        share(F.col("entitlement") == F.lit(spec.ck_entitlement)).alias("pct_ck_start"),
        share(F.col("billing_frequency") == F.lit(spec.monthly_billing)).alias("pct_monthly_start"),
        F.avg(F.col("activated").cast("double")).alias(LABEL),
    ]


def daily_features(activation: DataFrame, spec: CohortSpec, with_period: bool = True) -> DataFrame:
    """One row per start date with calendar attributes, covariates and label."""
    daily = activation.groupBy("start_dt").agg(*cohort_aggregates(spec))
    d = F.col("start_dt")
    cols = [
        dates.calendar_year(d).alias("yr"),
        dates.sunday_week(d).alias("wk_of_yr"),
        dates.day_of_week(d).alias("day_of_wk"),
        "start_dt",
        *COVARIATES,
        LABEL,
    ]
    if with_period:
        cols.append(dates.period_of(d, spec).alias("period"))
    return daily.select(*cols)


@dataclass
class CohortPipeline:
    """The activation pipeline over one range of local start dates.

    Every stage is a lazy DataFrame; page views and snapshots are bounded by
    partition date to what the start-date range can reach.
    """

    inputs: Inputs
    spec: CohortSpec
    start: dt.date | None
    end: dt.date | None = None
    view_floor: dt.date | None = None

    @cached_property
    def cohort(self) -> DataFrame:
        return C.subscriber_cohort(
            self.inputs.subscriptions, self.inputs.plans, self.spec, self.start, self.end
        )

    @cached_property
    def page_views(self) -> DataFrame:
        return C.bounded_page_views(
            self.inputs.page_views, self.spec, self.start, self.end, self.view_floor
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        lo, hi = C.snapshot_reach(self.spec, self.start, self.end)
        return self.inputs.snapshots.where(date_range_filter("partition_dt", lo, hi))

    @cached_property
    def window_views(self) -> DataFrame:
        return C.member_window_views(self.cohort, C.daily_view_counts(self.page_views), self.spec)

    @cached_property
    def member_weeks(self) -> DataFrame:
        return C.member_weeks(self.window_views, self.spec)

    @cached_property
    def activation(self) -> DataFrame:
        return C.member_activation_rows(self.member_weeks, self.snapshots, self.spec)

    def daily(self, with_period: bool = True) -> DataFrame:
        return daily_features(self.activation, self.spec, with_period)


def all_start_dates(inputs: Inputs, spec: CohortSpec) -> CohortPipeline:
    """Pipeline over every start date from the first training day, open-ended."""
    return CohortPipeline(inputs, spec, spec.train_start, None)


def period_pipeline(inputs: Inputs, spec: CohortSpec, period: str) -> CohortPipeline:
    start, end = spec.period_bounds(period)
    return CohortPipeline(inputs, spec, start, end, spec.view_floor(period))


def weekly_features(activation: DataFrame, spec: CohortSpec) -> DataFrame:
    """The daily covariates and label over Monday-week cohorts, weighted by members."""
    return (
        activation.withColumn("week_start", dates.week_start(F.col("start_dt")))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("members"), *cohort_aggregates(spec))
    )
