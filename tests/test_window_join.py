"""The window join spreads one account's page views over tasks and finds each of them once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import cohort
from cohortcast.spec import DEFAULT_SPEC


@pytest.fixture
def merge_joins(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_shared_account_is_spread_over_tasks(spark, merge_joins):
    first = dt.date(2021, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(400)]
    starts = days[::9]
    members = spark.createDataFrame([(i, 7, d) for i, d in enumerate(starts)], "subscriber_id long, user_id long, start_dt date")
    views = spark.createDataFrame([("7", d, d) for d in days], "user_id string, partition_dt date, view_dt date")
    found = cohort.window_page_views(members, views, DEFAULT_SPEC).withColumn("task", F.spark_partition_id()).collect()
    expected = sorted((i, d) for i, s in enumerate(starts) for d in days if 0 <= (d - s).days <= 27)
    assert sorted((r.subscriber_id, r.partition_dt) for r in found) == expected
    assert len({r.task for r in found}) > 1
