"""How far the counterfactual baseline can be trusted.

All jobs use the tuned forest's settings. None changes the published
predictions or the forest behind them; those that need a baseline publish one
only if there is none yet.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import forest as RF
from cohortcast.operators.encoding import complete_rows, encode_wide, fit_encoding
from cohortcast.operators.features import LABEL
from cohortcast.operators.util import safe_ratio, with_scalars
from cohortcast.plans.modelling import Study
from cohortcast.plans.publishing import counterfactual_lift, published_baseline, stored_encoding
from cohortcast.sources.sinks import read_published
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

#: First days of the months at which the baseline's ageing is tried out.
CUTOFFS = tuple(dt.date(2021 + m // 12, m % 12 + 1, 1) for m in range(3, 16))
#: Covariates measured after the start of a membership, which an intervention can move.
BEHAVIOUR = ("pct_save_in_mo1", "pct_erp_in_mo1", "pct_crossplatform_in_mo1")


def _squared(value: Column) -> Column:
    return value * value


def forest_oob_scores(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Error of the tuned forest on each fit day by those trees that never saw it, and over all days.

    The row without a date scores the forest.
    """
    s = Study(spark, data_dir, spec)
    found = RF.out_of_bag(s.fit_days, s.names, s.best_forest_params[0], s.search.refit_trees, s.search.seed)
    days = s.fit_days.select("start_dt", F.col("label").alias("actual")).join(found, "start_dt").select(
        "start_dt", "actual", "oob_trees", safe_ratio(F.col("total"), F.col("oob_trees")).alias("oob_prediction"),
    ).withColumn("mse", _squared(F.col("oob_prediction") - F.col("actual"))).checkpoint()
    whole = days.agg(F.avg("mse").alias("mse"), F.var_pop(F.when(F.col("mse").isNotNull(), F.col("actual"))).alias("spread"))
    r2 = F.when(F.col("spread") > 1e-18, 1 - F.col("mse") / F.col("spread")).when(F.col("mse") <= 1e-18, 1.0).when(F.col("mse").isNotNull(), 0.0)
    return days.withColumn("r2", F.lit(None).cast("double")).unionByName(whole.select("mse", r2.alias("r2")), allowMissingColumns=True)


def _fit_on(s: Study, days: DataFrame) -> tuple[DataFrame, list[str], DataFrame]:
    """A forest of the tuned settings that knows only ``days``, its features, and all days encoded for it."""
    encoding = fit_encoding(days.withColumn("period", F.lit("train")))
    rows = encode_wide(days, encoding)
    forest = RF.fit_forest(rows, encoding.names, s.best_forest_params[0], s.search.refit_trees, s.search.seed)
    return forest, encoding.names, encode_wide(s.daily, encoding)


def _complete_days(s: Study) -> DataFrame:
    return s.daily.where(complete_rows(s.encoding))


def counterfactual_backtest(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Predictions for the validation period by a forest, and an encoding, that know nothing of it.

    The row without a date sums up the period.
    """
    s = Study(spark, data_dir, spec)
    forest, names, wide = _fit_on(s, _complete_days(s).where(F.col("period") == "train"))
    days = RF.predict(wide.where(F.col("period") == "validation"), forest, names).select(
        "start_dt", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
    ).withColumn("error_points", (F.col("predicted") - F.col("actual")) * 100).withColumn("rmse_points", F.abs("error_points")).checkpoint()
    whole = days.agg(*[F.avg(c).alias(c) for c in ("actual", "predicted", "error_points")], F.sqrt(F.avg(_squared(F.col("error_points")))).alias("rmse_points"))
    return days.unionByName(whole, allowMissingColumns=True)


def baseline_error_by_age(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC, cutoffs: tuple[dt.date, ...] = CUTOFFS) -> DataFrame:
    """Prediction error by the time since a forest's last fitted day, for forests that end at each cut-off.

    Rows without a cut-off cover all of them together.
    """
    s = Study(spark, data_dir, spec)
    days = _complete_days(s).where(F.col("period") != "score").checkpoint()
    parts = []
    for cutoff in cutoffs:
        known = days.where(F.col("start_dt") < F.lit(cutoff))
        fitted = known.agg(F.count(F.lit(1)).alias("fit_days"), F.avg(LABEL).alias("mean")).first()
        if not fitted.fit_days:
            continue
        forest, names, wide = _fit_on(s, known)
        later = wide.where((F.col("start_dt") >= F.lit(cutoff)) & (F.col("period") != "score")).join(days.select("start_dt"), "start_dt", "left_semi")
        parts.append(RF.predict(later, forest, names).select(
            F.lit(cutoff).alias("cutoff"), F.floor(F.datediff("start_dt", F.lit(cutoff)) / 28).cast("int").alias("age"),
            F.lit(fitted.fit_days).cast("long").alias("fit_days"), ((F.col("prediction") - F.col("label")) * 100).alias("error"),
            ((F.lit(fitted["mean"]) - F.col("label")) * 100).alias("mean_error")))
    if not parts:
        return spark.createDataFrame([], "cutoff date, age int, fit_days long, n_days long, error_points double, rmse_points double, mean_rmse_points double")
    errors = reduce(DataFrame.union, parts).checkpoint()
    scores = [
        F.count(F.lit(1)).alias("n_days"), F.avg("error").alias("error_points"), F.sqrt(F.avg(_squared(F.col("error")))).alias("rmse_points"),
        F.sqrt(F.avg(_squared(F.col("mean_error")))).alias("mean_rmse_points")]
    single = errors.groupBy("cutoff", "age", "fit_days").agg(*scores)
    return single.unionByName(errors.groupBy("age").agg(*scores), allowMissingColumns=True)


def baseline_behaviour_shift(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """What the published baseline would be had members behaved as in the validation period after they joined.

    The forest that made the published predictions scores the same days again
    with the covariates that are measured after the start held at their means.
    """
    baseline = published_baseline(spark, data_dir, spec)
    path = baseline.select("model_path").first()
    published = baseline.select(F.col("sub_start_dt").alias("start_dt"), F.col("activation_rate").alias("predicted"))
    if path is None:
        return published.select("start_dt", *[F.lit(None).cast("double").alias(c) for c in (
            "actual", "predicted", "steady_predicted", "shift_points", "steady_lift_points")])
    s = Study(spark, data_dir, spec)
    encoding = stored_encoding(spark, path.model_path)
    means = s.daily.where(F.col("period") == "validation").agg(*[F.avg(c).alias(f"_{c}") for c in BEHAVIOUR])
    steady = with_scalars(s.daily.where(F.col("period") == "score"), means).withColumns({c: F.col(f"_{c}") for c in BEHAVIOUR})
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in BEHAVIOUR])
    scored = RF.predict(encode_wide(steady, encoding), read_published(spark, path.model_path), encoding.names).select(
        "start_dt", F.col("label").alias("actual"), F.when(known, F.col("prediction")).alias("steady_predicted"))
    return published.join(scored, "start_dt", "left").select(
        "start_dt", "actual", "predicted", "steady_predicted", ((F.col("predicted") - F.col("steady_predicted")) * 100).alias("shift_points"),
        ((F.col("actual") - F.col("steady_predicted")) * 100).alias("steady_lift_points"))


def placebo_test(lifts: DataFrame, errors: DataFrame) -> DataFrame:
    """Weekly lifts against the ordinary error of as many successive days before the cut-off.

    ``lifts`` and ``errors`` have start_dt, members and points. Every run of
    successive days with an error is a placebo, overlapping ones included, and
    the p-value counts those that err at least as much as the week departs.
    """
    weighted = F.sum(F.col("points") * F.col("members")) / F.sum("members")
    weeks = lifts.where("points is not null").groupBy(dates.week_start(F.col("start_dt")).alias("week")).agg(
        F.count(F.lit(1)).alias("n_days"), weighted.alias("lift_points"))
    ordered = Window.orderBy("start_dt")  # over the days of the validation period
    runs = []
    for n in range(1, 8):
        run = ordered.rowsBetween(0, n - 1)
        error = F.sum(F.col("points") * F.col("members")).over(run) / F.sum("members").over(run)
        runs.append(F.struct(F.lit(n).alias("run_days"), F.when(F.count(F.lit(1)).over(run) == n, F.abs(error)).alias("error")))
    placebos = errors.where("points is not null").withColumn("runs", F.array(*runs)).select(F.explode("runs").alias("r")).select("r.*").where("error is not null")
    compared = weeks.join(placebos, F.col("n_days") == F.col("run_days"), "left").groupBy("week", "n_days", "lift_points").agg(
        F.count("error").alias("placebos"), F.count_if(F.col("error") >= F.abs("lift_points")).alias("as_large"))
    return compared.select(
        "week", "n_days", "lift_points", "placebos", F.when(F.col("placebos") > 0, (1 + F.col("as_large")) / (1 + F.col("placebos"))).alias("p_value"))


def counterfactual_effect_test(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether each week's activation departs from the published baseline by more than the model's ordinary error."""
    lifts = counterfactual_lift(spark, data_dir, spec).select("start_dt", "members", F.col("lift_points").alias("points"))
    s = Study(spark, data_dir, spec)
    members = s.activation("validation").groupBy("start_dt").agg(F.count(F.lit(1)).alias("members"))
    errors = s.forest_predictions(s.forest(), ("validation",)).join(members, "start_dt").select(
        "start_dt", "members", ((F.col("actual") - F.col("prediction")) * 100).alias("points"))
    return placebo_test(lifts, errors)
