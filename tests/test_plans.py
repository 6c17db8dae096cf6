"""The feature plan prunes partitions, pushes filters to the scans and stays in the JVM."""

from cohortcast.plans import cohort_jobs
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_training_features_plan(spark):
    df = cohort_jobs.training_cohort_features(spark, f"{data_root()}/sf0.001")
    plan, logical = _plan(df), _optimized(df)
    assert "GreaterThanOrEqual(partition_dt,2020-03-16)" in plan
    assert "<= 2022-03-27" in logical  # window reach of the last start date
    assert ">= 2020-04-13" in logical and "<= 2022-03-28" in logical  # snapshot reach
    assert "In(entitlement, [ada,ck])" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "offer_code" not in plan.split("== Physical Plan ==")[1]
