"""Tables that jobs land have few files, however many files and days the input has."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortcast.plans import cohort_jobs, input_reports, streaming_jobs
from cohortcast.session import dataset_table
from cohortcast.sources.tables import INPUT_SCHEMAS, read_input
from cohortcast.streaming.incremental import SNAPSHOT_COLUMNS, VIEW_COLUMNS, ActivationStream, ViewActivityStream, file_stream
from tests.oracle import normalise


@pytest.fixture
def scattered(spark, tmp_path):
    """Made-up inputs over 80 days, with repeats and nulls, and every day's page views in each of four files."""
    first = dt.date(2021, 3, 1)
    day = lambda i: first + dt.timedelta(days=i)
    users = range(40)
    rows = {
        "subscriptions": [(u, u if u else None, ("ck", "ada", "other")[u % 3], dt.datetime(2021, 3, 1, 18) + dt.timedelta(days=u), None) for u in users],
        "plans": [(u, "iOS", ("monthly", "annual")[u % 2]) for u in users] + [(1, "iOS", "annual")],
        "page_views": [(str(u) if u else None, day(i), day(i - u % 3) if i % 7 else None, None, "/", "web")
                       for u in users for i in range(80) if (u + i) % 4 or u % 5 == 0 for _ in range(1 + i % 2)],
        "snapshots": [(u, day(u + 28), u % 2, None, 1) for u in users for _ in range(1 + u % 2)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, INPUT_SCHEMAS[name]).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_partitioned_load_writes_a_day_once(spark, scattered):
    days = input_reports.partitioned_page_views_load(spark, scattered).count()
    table = Path(dataset_table(spark, scattered, input_reports.PAGE_VIEW_TABLE))
    assert len(list(table.glob("*/*.parquet"))) == days


def test_streams_read_fewer_files_than_days(spark, scattered):
    streaming_jobs.streaming_daily_view_activity(spark, scattered)
    landed = list(Path(dataset_table(spark, scattered, streaming_jobs.STREAM_SOURCES)).rglob("*.parquet"))
    days = read_input(spark, scattered, "page_views").select("partition_dt").distinct().count()
    assert 0 < len(landed) < days


def test_streams_in_several_batches(spark, scattered, tmp_path):
    def arriving(name, columns, files):
        folder = f"{tmp_path}/arriving-{name}"
        rows = read_input(spark, scattered, name, columns)
        rows.repartitionByRange(files, F.col("partition_dt")).write.mode("overwrite").parquet(folder)
        return file_stream(spark, folder, name, columns, bytes_per_trigger=1)

    subscriptions, plans = (read_input(spark, scattered, name) for name in ("subscriptions", "plans"))
    members = ActivationStream(spark, subscriptions, plans, f"{tmp_path}/members")
    members.run(arriving("page_views", VIEW_COLUMNS, 3), arriving("snapshots", SNAPSHOT_COLUMNS, 2))
    assert len(list(Path(members.state).glob("batch_id=*"))) == 3
    rows = lambda df: normalise(map(tuple, df.collect()))
    assert not members.members().isEmpty()
    assert rows(members.members()) == rows(cohort_jobs.member_activation(spark, scattered))
    assert rows(members.daily()) == rows(cohort_jobs.build_daily_features(spark, scattered))

    traffic = ViewActivityStream(spark, input_reports._subscriber_texts(spark, scattered), f"{tmp_path}/traffic")
    traffic.run(arriving("page_views", VIEW_COLUMNS, 3))
    assert rows(traffic.table()) == rows(input_reports.daily_view_activity(spark, scattered))
    dated = read_input(spark, scattered, "page_views").where("view_dt is not null")
    assert spark.read.parquet(traffic.state).count() == dated.count()  # kept as they arrived, not counted first
