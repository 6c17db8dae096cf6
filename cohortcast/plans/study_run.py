"""The regular run: features, model comparison and published baseline, each redone only when stale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.plans.feature_store import file_listing, row_fingerprint, stored_daily_features
from cohortcast.plans.modelling import model_comparison
from cohortcast.plans.publishing import counterfactual_predictions
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import publish, read_published
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

#: How each stored table is made, and its date column.
TABLES: dict[str, tuple[Callable[[SparkSession, str, CohortSpec], DataFrame], str]] = {
    "features": (stored_daily_features, "start_dt"),
    "comparison": (model_comparison, "start_dt"),
    "predictions": (counterfactual_predictions, "sub_start_dt"),
}
ORIGIN = "files string, rows string, settings string"


def study_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the run keeps one of its tables."""
    return dataset_table(spark, data_dir, f"study-{name}")


def study_run(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Bring the stored tables up to date and tell what each holds and whether it was made anew.

    Beside each table lies a record of what it was made from. The input files'
    names, sizes and times settle most runs; only if they differ are the rows
    themselves compared. The record is emptied before a table is replaced and
    written after it, so that a run stopped between the two redoes the table.
    """
    files, settings, rows = file_listing(spark, data_dir), repr(spec), None
    found = []
    for name, (make, date) in TABLES.items():
        table = study_table(spark, data_dir, name)
        record = f"{table}-made-from"
        stored = read_published(spark, record)
        origin = stored.first() if stored is not None else None
        holds = origin is not None and origin.settings == settings
        if not (holds and origin.files == files):
            rows = rows or row_fingerprint(spark, data_dir)
            holds = holds and origin.rows == rows
            if not holds:
                publish(spark.createDataFrame([], ORIGIN), record)
                publish(make(spark, data_dir, spec), table)
            publish(spark.createDataFrame([(files, rows, settings)], ORIGIN), record)
        found.append(read_published(spark, table).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.min(date).alias("first_dt"), F.max(date).alias("last_dt"),
            F.lit(not holds).alias("rebuilt")))
    return found[0].union(found[1]).union(found[2])
