"""Streams, once consumed, equal the batch results; a rerun neither loses nor doubles rows."""

from cohortcast.plans import sql, streaming_jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows


def test_member_activation_stream_and_rerun(spark):
    d = f"{data_root()}/sf0.001"
    assert_same_rows(streaming_jobs.streaming_member_activation(spark, d), d, sql.load("member_activation"))
    assert_same_rows(streaming_jobs.streaming_daily_cohort_features(spark, d), d, sql.load("daily_cohort_features"))
    assert_same_rows(streaming_jobs.streaming_member_activation(spark, d), d, sql.load("member_activation"))


def test_view_activity_stream(spark):
    d = f"{data_root()}/sf0.001"
    assert_same_rows(streaming_jobs.streaming_daily_view_activity(spark, d), d, sql.load("daily_view_activity"))
