"""Every job with a DuckDB statement returns the same rows as DuckDB over the same tables."""

import pytest

from cohortcast.plans import cohort_jobs, feature_reports, input_reports, member_studies, sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows

MODULES = (cohort_jobs, feature_reports, input_reports, member_studies)
CORE = [
    "daily_cohort_features", "member_activation", "member_active_weeks", "window_page_views",
    "member_day28_behaviour", "subscriber_cohort", "member_week_flags", "activation_funnel",
    "cohort_date_gaps", "missing_day28_snapshots", "retention_after_activation", "first_week_page_activation",
    "matched_control_rates", "activation_change_drivers", "activation_definition_check",
]


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", [n for n in sql.available() if n != "partitioned_page_views_load"])
def test_matches_duckdb_small(spark, name):
    d = f"{data_root()}/sf0.001"
    assert_same_rows(job(name)(spark, d), d, sql.load(name))


@pytest.mark.parametrize("name", CORE + ["input_quality_report", "plan_conflicts", "duplicate_snapshot_report",
                                        "unmatched_view_user_ids", "daily_new_subscriptions"])
def test_matches_duckdb_odd(spark, name):
    d = f"{data_root()}/odd"
    assert_same_rows(job(name)(spark, d), d, sql.load(name))


def test_partitioned_load_replaces_on_rerun(spark):
    d = f"{data_root()}/sf0.001"
    first = input_reports.partitioned_page_views_load(spark, d)
    assert_same_rows(first, d, sql.load("partitioned_page_views_load"))
    input_reports.partitioned_page_views_load(spark, d).count()
    from cohortcast.session import dataset_table

    landed = spark.read.parquet(dataset_table(spark, d, input_reports.PAGE_VIEW_TABLE))
    assert landed.count() == spark.read.parquet(f"{d}/page_views.parquet").count()


def test_period_reads_are_date_ordered(spark):
    d = f"{data_root()}/sf0.001"
    rows = cohort_jobs.training_cohort_features(spark, d).collect()
    dates = [r["start_dt"] for r in rows]
    assert dates == sorted(dates)
