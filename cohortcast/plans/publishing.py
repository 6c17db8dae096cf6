"""Counterfactual baseline: score post-cut-off cohorts with the tuned forest and publish.

The published table replaces its previous version only when completely
written (see :mod:`cohortcast.sources.sinks`). Each stored prediction names
the forest that made it, and the encoding is kept under that forest's name.
Predictions and model thus change together, and the daily increment scores
newly matured cohorts with exactly the same model and feature layout, without
refitting.

Caveat kept from the study design: three covariates are measured in the same
28 days as the label, so an intervention that moves them also moves the
baseline. Scoring-period actuals are not published with the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators.encoding import FeatureEncoding, encode_wide
from cohortcast.operators.features import CohortPipeline
from cohortcast.operators.forest import predict
from cohortcast.plans.modelling import Study
from cohortcast.session import dataset_table
from cohortcast.sources.sinks import publish, read_published
from cohortcast.sources.tables import read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

PREDICTIONS = "counterfactual_predictions"


def _score(model_path: str, wide: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    forest = read_published(wide.sparkSession, model_path)
    return predict(wide, forest, encoding.names).select(
        F.col("start_dt").alias("sub_start_dt"),
        F.col("prediction").alias("activation_rate"),
        F.lit(model_path).alias("model_path"),
    )


def _encoding_table(model_path: str) -> str:
    return f"{model_path}-encoding"


def stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The published predictions with the model that made them, or ``None`` before the first publish."""
    return read_published(spark, dataset_table(spark, data_dir, PREDICTIONS))


def published_baseline(spark: SparkSession, data_dir: str, spec: CohortSpec) -> DataFrame:
    """The published predictions as they are; only if there are none yet, they are made first."""
    if stored_baseline(spark, data_dir) is None:
        counterfactual_predictions(spark, data_dir, spec)
    return stored_baseline(spark, data_dir)


def stored_encoding(spark: SparkSession, model_path: str) -> FeatureEncoding:
    """The encoding that a published forest was fitted with."""
    return FeatureEncoding.from_frame(read_published(spark, _encoding_table(model_path)))


def counterfactual_predictions(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Publish the tuned forest's predicted activation for every scoring-period start date."""
    s = Study(spark, data_dir, spec)
    model_path = s.forest_path()
    publish(s.encoding.to_frame(spark), _encoding_table(model_path))
    scoring = encode_wide(s.daily.where(F.col("period") == "score"), s.encoding)
    publish(_score(model_path, scoring, s.encoding), dataset_table(spark, data_dir, PREDICTIONS))
    return stored_baseline(spark, data_dir).drop("model_path")


def daily_counterfactual_increment(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Score scoring-period days that have features but no stored prediction, and add them.

    Uses the stored forest and encoding; stored predictions are never
    changed. Page views are read from the first start date on that has members
    but no prediction. A rerun with nothing new publishes nothing.
    """
    stored = stored_baseline(spark, data_dir)
    known = stored.first() if stored is not None else None
    if known is None:
        return counterfactual_predictions(spark, data_dir, spec)
    encoding = stored_encoding(spark, known["model_path"])
    inputs = read_inputs(spark, data_dir)
    predicted = stored.select(F.col("sub_start_dt").alias("start_dt"))
    started = CohortPipeline(inputs, spec, spec.score_start).cohort.select("start_dt").distinct()
    first = started.join(predicted, "start_dt", "left_anti").agg(F.min("start_dt")).first()[0]
    if first is None:
        return stored.drop("model_path")
    fresh = CohortPipeline(inputs, spec, first).daily().join(predicted, "start_dt", "left_anti")
    new_rows = _score(known["model_path"], encode_wide(fresh, encoding), encoding).checkpoint(eager=True)
    if not new_rows.isEmpty():
        publish(stored.unionByName(new_rows), dataset_table(spark, data_dir, PREDICTIONS))
    return stored_baseline(spark, data_dir).drop("model_path")


def counterfactual_lift(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Actual against counterfactual activation per scoring day, in points, with members.

    Reads the published baseline and leaves it as it is; only if there is none yet, one is published first.
    """
    preds = published_baseline(spark, data_dir, spec)
    p = CohortPipeline(read_inputs(spark, data_dir), spec, spec.score_start, None)
    counts = p.activation.groupBy("start_dt").agg(
        F.count(F.lit(1)).alias("members"), F.avg(F.col("activated").cast("double")).alias("actual")
    )
    joined = preds.select(F.col("sub_start_dt").alias("start_dt"), F.col("activation_rate").alias("predicted")).join(
        counts, "start_dt", "left"
    )
    return joined.select(
        "start_dt", "members", "actual", "predicted",
        ((F.col("actual") - F.col("predicted")) * 100).alias("lift_points"),
    )


def counterfactual_weekly_lift(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Member-weighted weekly actual against counterfactual activation after the cut-off."""
    lift = counterfactual_lift(spark, data_dir, spec)
    w = lift.groupBy(dates.week_start(F.col("start_dt")).alias("week")).agg(
        F.sum("members").cast("long").alias("members"),
        (F.sum(F.col("actual") * F.col("members")) / F.sum("members")).alias("actual"),
        (F.sum(F.col("predicted") * F.col("members")) / F.sum("members")).alias("predicted"),
    )
    return w.withColumn("lift_points", (F.col("actual") - F.col("predicted")) * 100)
