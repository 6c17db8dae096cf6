"""Model jobs: feature matrices, folds, lasso, ridge, forest, comparison and reports.

All jobs share a :class:`Study`. Its daily feature table is built once for the
input files as they are and stored, so a second job reads no page views. The
encoding is fitted on training plus validation days, and fit days carry their
contiguous fold numbers. Fitted forests and the forest search are kept below
the table root, keyed by a fingerprint of the fit days and the settings, so
later jobs on unchanged inputs reuse them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import forest as RF
from cohortcast.operators import linear as L
from cohortcast.operators.encoding import (
    FeatureEncoding,
    complete_rows,
    encode_long,
    encode_wide,
    fit_encoding,
)
from cohortcast.operators.features import LABEL, period_pipeline
from cohortcast.operators.folds import contiguous_folds
from cohortcast.operators.util import safe_ratio, with_scalars
from cohortcast.plans.feature_store import stored_daily_features
from cohortcast.session import table_root
from cohortcast.sources.sinks import publish, read_published
from cohortcast.sources.tables import read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

MODELS = ("rf", "lasso", "ridge")


@dataclass(frozen=True)
class ForestSearch:
    """How the forest is tuned and refitted.

    Each of the 2,500 grid points is scored on every fold by a forest of
    ``search_trees`` trees.
    """

    grid: tuple = field(default_factory=lambda: tuple(RF.study_grid()))
    folds: int = 5
    search_trees: int = 500
    refit_trees: int = 500
    seed: int = RF.SEED

    def key(self) -> str:
        text = repr((self.grid, self.folds, self.search_trees, self.seed))
        return hashlib.sha1(text.encode()).hexdigest()[:12]


DEFAULT_SEARCH = ForestSearch()


class Study:
    """Everything the model jobs share for one run over one set of inputs."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC,
                 search: ForestSearch | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.spec = spec
        self.search = search or DEFAULT_SEARCH
        self.daily = stored_daily_features(spark, data_dir, spec)

    def activation(self, period: str) -> DataFrame:
        """Members of a period's cohorts with their activation."""
        return period_pipeline(read_inputs(self.spark, self.data_dir), self.spec, period).activation

    @cached_property
    def encoding(self) -> FeatureEncoding:
        return fit_encoding(self.daily)

    @property
    def names(self) -> list[str]:
        return self.encoding.names

    @cached_property
    def wide(self) -> DataFrame:
        """Every day's features and label, one double column per feature."""
        return encode_wide(self.daily, self.encoding).withColumn(
            "_complete", complete_rows(self.encoding)
        )

    @cached_property
    def fit_days(self) -> DataFrame:
        """Training days without a null covariate, with contiguous fold numbers."""
        rows = self.wide.where((F.col("period") == "train") & F.col("_complete"))
        return contiguous_folds(rows, (5, 10)).checkpoint(eager=True)

    @cached_property
    def fingerprint(self) -> str:
        h = self.fit_days.select(F.xxhash64(*self.fit_days.columns).alias("h")).agg(
            F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")
        ).first()
        text = f"{h['s']}-{h['n']}-{','.join(self.names)}"
        return hashlib.sha1(text.encode()).hexdigest()[:16]

    # ----------------------------------------------------------------- linear

    @cached_property
    def linear_targets(self) -> DataFrame:
        moments = L.fold_moments(self.fit_days, self.names, "fold10")
        return L.target_moments(moments, 10).checkpoint(eager=True)

    def linear_scores(self, model: str) -> DataFrame:
        scores = L.cv_scores(self.linear_targets, self.names, model, L.alpha_grid())
        return L.fold_metrics(scores)

    @cached_property
    def lasso_search(self) -> DataFrame:
        per_alpha = self.lasso_fold_scores.groupBy("alpha").agg(F.avg("mse").alias("mean_mse"))
        best = per_alpha.agg(
            F.min_by("alpha", F.struct(F.col("mean_mse"), -F.col("alpha"))).alias("_best")
        )
        return with_scalars(per_alpha, best).select(
            "alpha", "mean_mse", (F.col("alpha") == F.col("_best")).alias("chosen")
        ).checkpoint(eager=True)

    @cached_property
    def ridge_search(self) -> DataFrame:
        per_alpha = self.ridge_fold_scores.groupBy("alpha").agg(F.avg("r2").alias("mean_r2"))
        best = per_alpha.agg(
            F.max_by("alpha", F.struct(F.col("mean_r2"), -F.col("alpha"))).alias("_best")
        )
        return with_scalars(per_alpha, best).select(
            "alpha", "mean_r2", (F.col("alpha") == F.col("_best")).alias("chosen")
        ).checkpoint(eager=True)

    @cached_property
    def lasso_fold_scores(self) -> DataFrame:
        return self.linear_scores("lasso").checkpoint(eager=True)

    @cached_property
    def ridge_fold_scores(self) -> DataFrame:
        return self.linear_scores("ridge").checkpoint(eager=True)

    def chosen_alpha(self, model: str) -> float:
        search = self.lasso_search if model == "lasso" else self.ridge_search
        return float(search.where("chosen").first()["alpha"])

    def coefficients(self, model: str) -> DataFrame:
        """(feature, alpha, weight) on all fit days at the chosen penalty; searched and fitted once, then kept."""
        penalties = hashlib.sha1(L.alpha_grid().tobytes()).hexdigest()[:12]
        stored = f"{self._store(model)}/{self.fingerprint}-{penalties}"
        if read_published(self.spark, stored) is None:
            publish(self._fitted_coefficients(model), stored)
        return read_published(self.spark, stored)

    def _fitted_coefficients(self, model: str) -> DataFrame:
        alpha = self.chosen_alpha(model)
        grid = L.alpha_grid()
        # The lasso is solved along the same warm-started path as the search.
        alphas = grid[grid >= alpha - 1e-15] if model == "lasso" else np.array([alpha])
        rows = L.coefficient_rows(self.linear_targets, self.names, model, alphas)
        return rows.where(F.abs(F.col("alpha") - F.lit(alpha)) <= 1e-12).select(
            "feature", F.lit(alpha).alias("alpha"), "weight"
        )

    @cached_property
    def long_all(self) -> DataFrame:
        return encode_long(self.daily, self.encoding, with_label=True)

    @cached_property
    def linear_predictions(self) -> DataFrame:
        lasso = L.predict_linear(self.long_all, self.coefficients("lasso"), "lasso_pred")
        ridge = L.predict_linear(self.long_all, self.coefficients("ridge"), "ridge_pred")
        days = self.daily.select("start_dt", "period", F.col(LABEL).alias("actual"))
        return days.join(lasso, "start_dt", "left").join(ridge, "start_dt", "left").select(
            "start_dt", "period", "actual", "lasso_pred", "ridge_pred"
        ).checkpoint(eager=True)

    # ----------------------------------------------------------------- forest

    def _store(self, kind: str) -> str:
        return f"{table_root(self.spark)}/model-store/{kind}"

    @cached_property
    def forest_scores(self) -> DataFrame:
        """Mean five-fold R-squared and rank of every grid candidate (cached by fingerprint)."""
        table = f"{self._store('forest-search')}/{self.fingerprint}-{self.search.key()}"
        found = read_published(self.spark, table)
        if found is not None:
            return found
        df = RF.grid_search(
            self.fit_days, self.names, list(self.search.grid), f"fold{self.search.folds}", self.search.search_trees, self.search.seed)
        publish(df, table)
        return read_published(self.spark, table)

    @cached_property
    def best_forest_params(self) -> tuple[RF.ForestParams, float]:
        r = self.forest_scores.where(F.col("rank") == 1).first()
        p = RF.ForestParams(int(r["min_samples_split"]), r["max_features"], r["min_samples_leaf"], r["ccp_alpha"])
        return p, float(r["mean_r2"])

    def forest(self, params: RF.ForestParams | None = None, trees: int | None = None, seed: int | None = None) -> DataFrame:
        """Nodes of the forest fitted on all fit days; by default the tuned one."""
        return read_published(self.spark, self.forest_path(params, trees, seed))

    def forest_path(self, params: RF.ForestParams | None = None, trees: int | None = None,
                    seed: int | None = None) -> str:
        """Where the forest of these settings and fit days is stored; fits it first if it is not."""
        params = params or self.best_forest_params[0]
        trees = trees or self.search.refit_trees
        seed = self.search.seed if seed is None else seed
        tag = hashlib.sha1(repr((params, trees, seed)).encode()).hexdigest()[:12]
        stored = f"{self._store('forest')}/{self.fingerprint}-{tag}"
        if read_published(self.spark, stored) is None:
            publish(RF.fit_forest(self.fit_days, self.names, params, trees, seed), stored)
        return stored

    def forest_predictions(self, forest: DataFrame, periods=("train", "validation")) -> DataFrame:
        rows = self.wide.where(F.col("period").isin(*periods))
        return RF.predict(rows, forest, self.names).select(
            "start_dt", "period", F.col("label").alias("actual"), "prediction"
        )

    @cached_property
    def comparison(self) -> DataFrame:
        """Every training and validation day with actual and all three predictions."""
        rf = self.forest_predictions(self.forest()).select(
            "start_dt", F.col("prediction").alias("rf_pred")
        )
        lin = self.linear_predictions.where(F.col("period").isin("train", "validation"))
        return lin.join(rf, "start_dt", "left").select(
            "start_dt", "period", "actual", "rf_pred", "lasso_pred", "ridge_pred"
        ).checkpoint(eager=True)


def _rmse(err):
    return F.sqrt(F.avg(err * err))


# --------------------------------------------------------------------- jobs

def encoded_feature_matrix(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Long-form model features of training and validation days with their label."""
    s = Study(spark, data_dir, spec)
    return s.long_all.where(F.col("period").isin("train", "validation"))


def scoring_feature_matrix(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Scoring-day features in the training layout; unseen levels are all zeros."""
    s = Study(spark, data_dir, spec)
    return s.long_all.where(F.col("period") == "score").select("start_dt", "feature", "value")


def contiguous_fold_assignment(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Five- and ten-fold numbers of fit days in date order."""
    return Study(spark, data_dir, spec).fit_days.select("start_dt", "fold5", "fold10")


def lasso_alpha_search(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Ten-fold mean squared error of the lasso at each of 10,000 penalties."""
    return Study(spark, data_dir, spec).lasso_search


def ridge_alpha_search(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Ten-fold mean R-squared of ridge at each of 10,000 penalties."""
    return Study(spark, data_dir, spec).ridge_search


def lasso_fit(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Lasso weights on all fit days at the cross-validated penalty."""
    return Study(spark, data_dir, spec).coefficients("lasso")


def ridge_fit(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Ridge weights on all fit days at the cross-validated penalty."""
    return Study(spark, data_dir, spec).coefficients("ridge")


def lasso_coefficient_path(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Non-zero lasso weights and the intercept at every penalty of the grid."""
    s = Study(spark, data_dir, spec)
    return L.coefficient_rows(s.linear_targets, s.names, "lasso", L.alpha_grid(), nonzero_only=True)


def cv_fold_scores(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-fold and mean MSE and R-squared of lasso and ridge at their chosen penalties."""
    s = Study(spark, data_dir, spec)
    parts = []
    for model, scores, search in (
        ("lasso", s.lasso_fold_scores, s.lasso_search),
        ("ridge", s.ridge_fold_scores, s.ridge_search),
    ):
        chosen = search.where("chosen").select("alpha")
        rows = scores.join(chosen, "alpha", "left_semi").select(
            F.lit(model).alias("model"), "fold", "n_days", "mse", "r2"
        )
        means = rows.groupBy("model").agg(
            F.lit(None).cast("int").alias("fold"),
            F.sum("n_days").cast("long").alias("n_days"),
            F.avg("mse").alias("mse"),
            F.avg("r2").alias("r2"),
        )
        parts += [rows, means]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def linear_predictions(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Lasso and ridge predictions for every training, validation and scoring day."""
    return Study(spark, data_dir, spec).linear_predictions


def forest_grid_search(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean five-fold R-squared and rank of each of the 2,500 forest candidates."""
    return Study(spark, data_dir, spec).forest_scores


def forest_fit(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC,
               params: RF.ForestParams = RF.ForestParams(), trees: int = 500, seed: int = RF.SEED) -> DataFrame:
    """In-sample predictions of a bootstrapped forest on the fit days."""
    s = Study(spark, data_dir, spec)
    fitted = RF.predict(s.fit_days, s.forest(params, trees, seed), s.names)
    return fitted.select("start_dt", F.col("label").alias("actual"), "prediction")


def forest_pruned_fit(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC,
                      ccp_alpha: float | None = None) -> DataFrame:
    """The tuned forest refitted with cost-complexity pruning at a given alpha.

    ``ccp_alpha`` defaults to the smallest non-zero grid value. Returns
    training and validation predictions with the alpha used.
    """
    s = Study(spark, data_dir, spec)
    best, _ = s.best_forest_params
    alpha = float(np.linspace(0.0, 1.0, RF.CCP_ALPHA_COUNT)[1]) if ccp_alpha is None else ccp_alpha
    params = RF.ForestParams(best.min_samples_split, best.max_features, best.min_samples_leaf, alpha)
    return s.forest_predictions(s.forest(params)).withColumn("ccp_alpha", F.lit(alpha))


def forest_refit_best(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The winning forest refitted on all fit days, predicting training and validation days."""
    s = Study(spark, data_dir, spec)
    return s.forest_predictions(s.forest())


def forest_feature_importance(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Impurity-based importance of each feature in the tuned forest, ranked."""
    s = Study(spark, data_dir, spec)
    gains = s.forest().where("tree >= 0 and feature is not null").groupBy("tree", "feature").agg(F.sum("loss_decrease").alias("gain"))
    of_tree = Window.partitionBy("tree")
    shares = gains.withColumn("share", safe_ratio(F.col("gain"), F.sum("gain").over(of_tree)))
    summed = shares.groupBy("feature").agg(F.sum("share").alias("share"))
    features = spark.createDataFrame([(n,) for n in s.names], "feature string").join(summed, "feature", "left")
    total = with_scalars(features, summed.agg(F.sum("share").alias("total")))
    importance = total.select("feature", F.coalesce(safe_ratio(F.col("share"), F.col("total")), F.lit(0.0)).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))  # over the features
    return importance.withColumn("rank", rank)


def model_comparison(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation days: actual activation against forest, lasso and ridge predictions."""
    c = Study(spark, data_dir, spec).comparison
    return c.where(F.col("period") == "validation").select(
        "start_dt", "actual", "rf_pred", "lasso_pred", "ridge_pred"
    )


def _long_comparison(c: DataFrame) -> DataFrame:
    return c.unpivot(["start_dt", "period", "actual"], ["rf_pred", "lasso_pred", "ridge_pred"], "series", "pred")


def model_rmse_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """RMSE of each model on training (in-sample) and validation days."""
    c = Study(spark, data_dir, spec).comparison
    long = _long_comparison(c).where(F.col("pred").isNotNull())
    return long.groupBy(
        F.regexp_replace("series", "_pred$", "").alias("model"), "period"
    ).agg(F.count(F.lit(1)).alias("n_days"), _rmse(F.col("pred") - F.col("actual")).alias("rmse"))


def generalization_gap(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation RMSE over training RMSE, minus one, per model."""
    r = model_rmse_report(spark, data_dir, spec)
    g = r.groupBy("model").agg(
        F.max(F.when(F.col("period") == "train", F.col("rmse"))).alias("train_rmse"),
        F.max(F.when(F.col("period") == "validation", F.col("rmse"))).alias("validation_rmse"),
    )
    return g.withColumn("gap", safe_ratio(F.col("validation_rmse"), F.col("train_rmse")) - 1)


def pruning_rmse_change(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation RMSE of the tuned forest against the same forest without pruning."""
    s = Study(spark, data_dir, spec)
    best, _ = s.best_forest_params
    unpruned = RF.ForestParams(best.min_samples_split, best.max_features, best.min_samples_leaf, 0.0)
    rmses = []
    for model in (s.forest(best), s.forest(unpruned)):
        p = s.forest_predictions(model, ("validation",))
        rmses.append(p.agg(_rmse(F.col("prediction") - F.col("actual")).alias("r")))
    joined = with_scalars(rmses[0].withColumnRenamed("r", "pruned_rmse"),
                          rmses[1].withColumnRenamed("r", "unpruned_rmse"))
    return joined.select(
        "pruned_rmse", "unpruned_rmse",
        (safe_ratio(F.col("pruned_rmse"), F.col("unpruned_rmse")) - 1).alias("change"),
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation days in long form, actual and each prediction in percent."""
    c = model_comparison(spark, data_dir, spec)
    long = c.unpivot(["start_dt"], ["actual", "rf_pred", "lasso_pred", "ridge_pred"], "series", "v")
    return long.select("start_dt", "series", (F.col("v") * 100).alias("rate_pct"))


def residual_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Validation-day prediction errors in percentage points per model."""
    c = model_comparison(spark, data_dir, spec)
    diffs = c.select(
        "start_dt",
        *[((F.col(f"{m}_pred") - F.col("actual")) * 100).alias(f"{m}_diff") for m in MODELS],
    )
    return diffs.unpivot(["start_dt"], [f"{m}_diff" for m in MODELS], "model", "diff_points")


def weekly_fit_report(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Weekly means of actual and in-sample predicted activation over training days."""
    c = Study(spark, data_dir, spec).comparison.where(F.col("period") == "train")
    long = c.unpivot(["start_dt"], ["actual", "rf_pred", "lasso_pred", "ridge_pred"], "series", "v")
    return long.groupBy(dates.week_start(F.col("start_dt")).alias("week"), "series").agg(
        F.count(F.lit(1)).alias("n_days"), (F.avg("v") * 100).alias("rate_pct")
    )


def baseline_mean_rmse(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Error of predicting the training-period mean activation for every day."""
    from cohortcast.plans.cohort_jobs import build_daily_features

    daily = build_daily_features(spark, data_dir, spec)
    base = daily.where(F.col("period") == "train").agg(F.avg(LABEL).alias("baseline"))
    return with_scalars(daily, base).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.first("baseline").alias("baseline"),
        _rmse(F.col("baseline") - F.col(LABEL)).alias("rmse"),
    )


def model_selection_summary(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Tuned settings of the three models with their cross-validation scores."""
    s = Study(spark, data_dir, spec)
    lasso = s.lasso_search.where("chosen").select(
        F.lit("lasso").alias("model"), F.lit("alpha").alias("setting"),
        F.col("alpha").alias("value"), F.col("mean_mse").alias("cv_score"),
    )
    ridge = s.ridge_search.where("chosen").select(
        F.lit("ridge").alias("model"), F.lit("alpha").alias("setting"),
        F.col("alpha").alias("value"), F.col("mean_r2").alias("cv_score"),
    )
    best = s.forest_scores.where(F.col("rank") == 1)
    settings = ["min_samples_split", "max_features", "min_samples_leaf", "ccp_alpha"]
    rf = best.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("setting"), F.col(k).cast("double").alias("value")) for k in settings
        ])).alias("s"), "mean_r2",
    ).select(F.lit("rf").alias("model"), "s.setting", "s.value", F.col("mean_r2").alias("cv_score"))
    return lasso.unionByName(ridge).unionByName(rf)
