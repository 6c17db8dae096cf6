"""Reports over the daily feature table: seasonality, correlation, summaries, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators.features import COVARIATES, LABEL, all_start_dates
from cohortcast.operators.util import safe_ratio
from cohortcast.sources.tables import read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec


def _daily(spark: SparkSession, data_dir: str, spec: CohortSpec):
    p = all_start_dates(read_inputs(spark, data_dir), spec)
    return p, p.daily()


def seasonality_profile(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean daily activation by weekday and by Sunday week over training days."""
    _, daily = _daily(spark, data_dir, spec)
    train = daily.where(F.col("period") == "train")
    parts = [
        train.groupBy(F.col(dim).alias("level")).agg(
            F.count(F.lit(1)).alias("n_days"), F.avg(LABEL).alias("mean_pct_wau")
        ).select(F.lit(dim).alias("dimension"), F.col("level").cast("int"), "n_days", "mean_pct_wau")
        for dim in ("day_of_wk", "wk_of_yr")
    ]
    return parts[0].unionByName(parts[1])


def _long_covariates(daily: DataFrame, columns) -> DataFrame:
    return daily.unpivot(["period", "start_dt", LABEL], list(columns), "covariate", "x")


def feature_correlations(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Pearson correlation of each covariate with the label, per period, over the days that have both."""
    _, daily = _daily(spark, data_dir, spec)
    both = F.col("x").isNotNull() & F.col(LABEL).isNotNull()
    g = _long_covariates(daily, COVARIATES).groupBy("period", "covariate").agg(
        F.count(F.when(both, 1)).alias("n_days"),
        F.covar_pop("x", LABEL).alias("_c"),
        F.var_pop(F.when(both, F.col("x"))).alias("_vx"),
        F.var_pop(F.when(both, F.col(LABEL))).alias("_vy"),
    )
    ok = (F.col("n_days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select(
        "period", "covariate", "n_days",
        F.when(ok, F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
    )


def feature_summary_stats(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, nulls, mean, population stddev, min and max per period and column."""
    _, daily = _daily(spark, data_dir, spec)
    long = daily.unpivot(["period", "start_dt"], list(COVARIATES) + [LABEL], "column_name", "v")
    return long.groupBy("period", "column_name").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.col("v").isNull().cast("long")).alias("n_null"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )


def scoring_feature_drift(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Shift of each covariate's scoring mean from its training mean, in training stddevs."""
    _, daily = _daily(spark, data_dir, spec)
    long = _long_covariates(daily, COVARIATES)
    is_train = F.col("period") == "train"
    is_score = F.col("period") == "score"
    g = long.groupBy("covariate").agg(
        F.avg(F.when(is_train, F.col("x"))).alias("train_mean"),
        F.stddev_pop(F.when(is_train, F.col("x"))).alias("train_stddev"),
        F.avg(F.when(is_score, F.col("x"))).alias("score_mean"),
    )
    return g.select(
        "covariate", "train_mean", "train_stddev", "score_mean",
        safe_ratio(F.col("score_mean") - F.col("train_mean"), F.col("train_stddev")).alias("z"),
    )


def weekly_activation_rates(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Unweighted weekly mean of the daily activation rate, with members behind it."""
    p, daily = _daily(spark, data_dir, spec)
    wk = dates.week_start(F.col("start_dt"))
    rates = daily.groupBy(wk.alias("week")).agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg(LABEL) * 100).alias("rate_pct")
    )
    members = p.activation.groupBy(wk.alias("week")).agg(F.count(F.lit(1)).alias("members"))
    return rates.join(members, "week", "left").select("week", "n_days", "members", "rate_pct")
