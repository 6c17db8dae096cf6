"""Stored tables follow inputs that grow between runs, and the published baseline only gains dates."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.forest import ForestParams
from cohortcast.plans import cohort_jobs, input_reports, maintenance, modelling, publishing, streaming_jobs
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import publish
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(repr(round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.collect())


@pytest.fixture
def growing(spark, tmp_path):
    """A copy of the inputs that holds half of the page views and early snapshots, and a way to add the rest."""
    source, target = f"{data_root()}/sf0.001", str(tmp_path)
    late = {
        "page_views": F.pmod(F.xxhash64("user_id", "partition_dt", "view_dt"), F.lit(2)) == 1,
        "snapshots": F.col("partition_dt") >= "2021-09-10",
    }
    for name in ("subscriptions", "plans"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    for name, is_late in late.items():
        spark.read.parquet(f"{source}/{name}.parquet").where(~is_late).write.parquet(f"{target}/{name}.parquet")

    def complete():
        for name, is_late in late.items():
            rows = spark.read.parquet(f"{source}/{name}.parquet").where(is_late)
            assert not rows.isEmpty()
            rows.write.mode("append").parquet(f"{target}/{name}.parquet")

    return target, complete


def test_stream_takes_up_added_rows(spark, growing):
    folder, complete = growing
    before = _rows(streaming_jobs.streaming_daily_view_activity(spark, folder))
    assert before == _rows(input_reports.daily_view_activity(spark, folder))
    complete()
    after = _rows(streaming_jobs.streaming_daily_view_activity(spark, folder))
    assert after == _rows(input_reports.daily_view_activity(spark, folder)) != before


def test_gained_rows_count_repeats(spark):
    schema = "user_id string, partition_dt date"
    day = F.to_date(F.lit("2022-03-01"))
    landed = spark.createDataFrame([("1",), (None,)], "user_id string").withColumn("partition_dt", day)
    rows = spark.createDataFrame([("1",), ("1",), (None,)], "user_id string").withColumn("partition_dt", day)
    assert [r.user_id for r in streaming_jobs._gained_rows(rows, landed).collect()] == ["1"]
    assert streaming_jobs._gained_rows(rows, rows).isEmpty()
    assert streaming_jobs._gained_rows(rows, spark.createDataFrame([], schema)).count() == 3


def test_nothing_gained_reads_no_row_again(spark, capsys):
    rows = spark.read.parquet(f"{data_root()}/sf0.001/page_views.parquet").select("user_id", "partition_dt")
    streaming_jobs._gained_rows(rows, rows).explain()
    plan = capsys.readouterr().out
    assert "LocalTableScan" in plan and "Scan parquet" not in plan and "Join" not in plan


def test_increment_adds_only_missing_dates(spark, monkeypatch):
    fitted = modelling.Study.forest_path
    monkeypatch.setattr(modelling.Study, "forest_path", lambda study: fitted(study, ForestParams(), trees=5))
    folder = f"{data_root()}/sf0.001"
    table = dataset_table(spark, folder, publishing.PREDICTIONS)
    full = _rows(publishing.counterfactual_predictions(spark, folder))
    stored = publishing.stored_baseline(spark, folder)
    last = stored.agg(F.max("sub_start_dt")).first()[0]
    publish(stored.where(F.col("sub_start_dt") < F.lit(last)), table)
    assert _rows(publishing.daily_counterfactual_increment(spark, folder)) == full
    written = [f.stat().st_mtime_ns for f in Path(table).glob("*.parquet")]
    assert _rows(publishing.daily_counterfactual_increment(spark, folder)) == full
    assert publishing.counterfactual_lift(spark, folder).count() == len(full)
    assert [f.stat().st_mtime_ns for f in Path(table).glob("*.parquet")] == written


def test_forest_fit_stays_within_labels(spark):
    rows = modelling.forest_fit(spark, f"{data_root()}/sf0.001", params=ForestParams(6, 0.5, 3), trees=5, seed=1).collect()
    labels = [r.actual for r in rows]
    assert rows and all(min(labels) <= r.prediction <= max(labels) for r in rows)
