"""Checks of the baseline, the members' early scores and the regular run, with a small forest search."""

import datetime as dt
import shutil
import uuid
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.operators import forest as RF
from cohortcast.operators import linear
from cohortcast.plans import baseline_checks, cohort_jobs, donor_pool, early_activation, modelling, publishing, sql, study_run
from tests.conftest import data_root
from tests.oracle import duck_rows


@pytest.fixture(autouse=True)
def small_search(monkeypatch):
    grid = (RF.ForestParams(2, 0.5, 0.02, 0.0), RF.ForestParams(2, 0.5, 0.03, 0.0))
    monkeypatch.setattr(modelling, "DEFAULT_SEARCH", modelling.ForestSearch(grid=grid, search_trees=10, refit_trees=40))
    monkeypatch.setattr(linear, "alpha_grid", lambda: np.geomspace(10, 0.0001, 20))


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


@pytest.fixture
def copied(small, tmp_path):
    """Inputs of one's own, to change."""
    for name in ("subscriptions", "plans", "page_views", "snapshots"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path)
    return str(tmp_path)


def change(spark, folder, name, fn):
    """Replace an input by what ``fn`` makes of it."""
    path = Path(folder, f"{name}.parquet")
    fn(spark.read.parquet(str(path))).write.parquet(f"{folder}/changed")
    path.rename(f"{folder}/former-{uuid.uuid4().hex}")
    Path(folder, "changed").rename(path)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_model_reports_agree_with_their_predictions(spark, small):
    compared = modelling.model_comparison(spark, small).toPandas()
    labels = [r.actual for r in modelling.forest_refit_best(spark, small).where("period = 'train'").collect()]
    assert compared.rf_pred.between(min(labels), max(labels)).all()
    rmse = {(r.model, r.period): r.rmse for r in modelling.model_rmse_report(spark, small).collect()}
    residuals = modelling.residual_report(spark, small).toPandas()
    for model in modelling.MODELS:
        error = compared[f"{model}_pred"] - compared.actual
        assert np.isclose(rmse[model, "validation"], np.sqrt((error**2).mean()))
        points = residuals[residuals.model == f"{model}_diff"].diff_points
        assert np.allclose(sorted(points), sorted(error * 100))
    gaps = {r.model: r.gap for r in modelling.generalization_gap(spark, small).collect()}
    assert all(np.isclose(gaps[m], rmse[m, "validation"] / rmse[m, "train"] - 1) for m in modelling.MODELS)
    importance = modelling.forest_feature_importance(spark, small).toPandas()
    assert np.isclose(importance.importance.sum(), 1) and importance["rank"].is_unique


def test_out_of_bag_errors(spark, small):
    found = baseline_checks.forest_oob_scores(spark, small).toPandas()
    days, whole = found[found.start_dt.notna()], found[found.start_dt.isna()].iloc[0]
    assert 0.3 < days.oob_trees.mean() / 40 < 0.44
    assert days.oob_prediction.dropna().between(days.actual.min(), days.actual.max()).all()
    used = days[days.oob_prediction.notna()]
    assert np.isclose(whole.mse, ((used.oob_prediction - used.actual) ** 2).mean())
    assert np.isclose(whole.r2, 1 - whole.mse / used.actual.var(ddof=0))


def test_backtest_knows_nothing_of_the_validation_period(spark, small, monkeypatch):
    before = rows(baseline_checks.counterfactual_backtest(spark, small))
    daily = modelling.Study(spark, small).daily
    changed = max(r[0] for r in before if r[0])
    settings = modelling.Study(spark, small).best_forest_params
    monkeypatch.setattr(modelling.Study, "best_forest_params", settings)
    monkeypatch.setattr(modelling, "stored_daily_features", lambda *_: daily.where(F.col("start_dt") != F.lit(changed)))
    after = rows(baseline_checks.counterfactual_backtest(spark, small))
    assert [r for r in before if r[0] not in (None, changed)] == [r for r in after if r[0]]


def test_error_by_age_covers_all_later_days(spark, small):
    cutoffs = (dt.date(2019, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 4, 1))
    found = baseline_checks.baseline_error_by_age(spark, small, cutoffs=cutoffs).toPandas()
    daily = modelling.Study(spark, small).daily.where("period != 'score' and pct_crossplatform_in_mo1 is not null").toPandas()
    for cutoff in cutoffs[1:]:
        own = found[found.cutoff == cutoff]
        assert own.n_days.sum() == (daily.start_dt >= cutoff).sum() and set(own.fit_days) == {(daily.start_dt < cutoff).sum()}
    assert found[found.cutoff.isna()].n_days.sum() == found[found.cutoff.notna()].n_days.sum()
    assert cutoffs[0] not in set(found.cutoff)


def test_behaviour_shift_and_lift_agree(spark, small):
    lift = {r.start_dt: r.lift_points for r in publishing.counterfactual_lift(spark, small).collect()}
    found = baseline_checks.baseline_behaviour_shift(spark, small).collect()
    assert found and {r.start_dt for r in found} == set(lift)
    assert all(np.isclose(r.steady_lift_points - r.shift_points, lift[r.start_dt]) for r in found if r.steady_predicted is not None)


def test_placebos_equal_trying_every_run(spark):
    rng = np.random.default_rng(2)
    day = lambda i: dt.date(2022, 3, 1) + dt.timedelta(days=i)
    errors = [(day(i), int(rng.integers(1, 9)), None if i == 7 else float(rng.normal())) for i in range(20)]
    lifts = [(day(60 + i), int(rng.integers(1, 9)), None if i == 3 else float(rng.normal())) for i in range(12)]
    schema = "start_dt date, members long, points double"
    found = baseline_checks.placebo_test(spark.createDataFrame(lifts, schema), spark.createDataFrame(errors, schema)).collect()
    mean = lambda part: sum(n * p for _, n, p in part) / sum(n for _, n, _ in part)
    used = [e for e in errors if e[2] is not None]
    weeks = {}
    for d, n, p in lifts:
        if p is not None:
            weeks.setdefault(d - dt.timedelta(days=d.weekday()), []).append((d, n, p))
    assert {r.week for r in found} == set(weeks)
    for r in found:
        own = weeks[r.week]
        runs = [abs(mean(used[i : i + len(own)])) for i in range(len(used) - len(own) + 1)]
        assert (r.n_days, r.placebos) == (len(own), len(runs)) and np.isclose(r.lift_points, mean(own))
        assert np.isclose(r.p_value, (1 + sum(e >= abs(mean(own)) for e in runs)) / (1 + len(runs)))
    none = baseline_checks.placebo_test(spark.createDataFrame(lifts, schema), spark.createDataFrame([], schema)).first()
    assert (none.placebos, none.p_value) == (0, None)


def test_effect_test_leaves_the_baseline_alone(spark, small):
    before = rows(publishing.published_baseline(spark, small, modelling.DEFAULT_SPEC))
    found = baseline_checks.counterfactual_effect_test(spark, small).collect()
    assert found and all(0 < r.p_value <= 1 for r in found if r.placebos)
    assert rows(publishing.stored_baseline(spark, small)) == before


EARLY = """, last AS (SELECT max(partition_dt) AS d FROM page_views)
SELECT m.start_dt, m.user_id, m.entitlement, m.platform, m.billing_frequency,
       (SELECT COUNT(*) FROM page_views v WHERE v.user_id = CAST(m.user_id AS VARCHAR) AND v.partition_dt BETWEEN m.start_dt AND m.start_dt + 6) AS views,
       CASE WHEN m.start_dt + 27 <= last.d THEN CASE WHEN w.active_weeks = 4 THEN 1 ELSE 0 END END AS activated
FROM members0 m CROSS JOIN last LEFT JOIN mweeks w ON w.user_id = m.user_id AND w.start_dt = m.start_dt AND w.entitlement = m.entitlement
 AND w.billing_frequency IS NOT DISTINCT FROM m.billing_frequency
WHERE m.user_id IS NOT NULL AND m.start_dt > DATE '2022-02-28' AND m.start_dt + 6 <= last.d"""


def test_early_scores_use_the_first_week_only(spark, copied):
    scored = early_activation.early_activation_scores(spark, copied)
    first = rows(scored)
    _, expected = duck_rows(copied, f"WITH {sql.load('member_active_weeks').split('WITH ', 1)[1].rsplit('SELECT', 1)[0]}{EARLY}")
    assert sorted(((*r[:6], r[7]) for r in first), key=repr) == sorted(expected, key=repr)
    assert all(0 <= r[6] <= 1 for r in first)

    late = lambda views: views.unionByName(views.where("partition_dt > '2022-04-15'").withColumn("partition_dt", F.date_add("partition_dt", 60)))
    change(spark, copied, "page_views", late)
    chances = {r[:5]: r[6] for r in rows(early_activation.early_activation_scores(spark, copied))}
    early = [r for r in first if r[0] < dt.date(2022, 4, 1)]
    assert early and all(chances[r[:5]] == r[6] for r in early)


def test_early_scores_beat_the_training_share(spark, sf001):
    members = early_activation.members_with_first_week(spark, sf001, modelling.DEFAULT_SPEC)
    share = members.where("start_dt <= '2022-02-28'").agg(F.avg("activated")).first()[0]
    held_out = early_activation.early_activation_scores(spark, sf001).where("start_dt <= '2022-04-13'").toPandas()
    assert ((held_out.probability - held_out.activated) ** 2).mean() < ((share - held_out.activated) ** 2).mean()


def test_study_run_redoes_only_what_is_stale(spark, copied):
    run = lambda: {r.table_name: r for r in study_run.study_run(spark, copied).collect()}
    stored = lambda name: rows(study_run.read_published(spark, study_run.study_table(spark, copied, name)))
    first, again = run(), run()
    assert all(r.rebuilt for r in first.values()) and not any(r.rebuilt for r in again.values())
    assert [r[:4] for r in first.values()] == [r[:4] for r in again.values()]
    change(spark, copied, "snapshots", lambda df: df.repartition(3))
    assert not any(r.rebuilt for r in run().values())
    change(spark, copied, "snapshots", lambda df: df.withColumn("save", F.lit(0).cast("long")))
    assert all(r.rebuilt for r in run().values())
    assert stored("features") == rows(cohort_jobs.build_daily_features(spark, copied))
    assert stored("comparison") == rows(modelling.model_comparison(spark, copied))


def test_donor_weights_are_the_best_of_many():
    rng = np.random.default_rng(4)
    for donors, spans in ((1, 5), (4, 12), (6, 3), (3, 0)):
        x, y, n = rng.random((spans, donors)), rng.random(spans), rng.integers(1, 50, spans).astype(float)
        found = donor_pool.donor_weights(y, x, n)
        gap = lambda w: (n * (y - x @ w) ** 2).sum()
        assert found.min() >= 0 and np.isclose(found.sum(), 1)
        assert all(gap(found) <= gap(w) + 1e-9 for w in rng.dirichlet(np.full(donors, 0.5), 3000))
    assert np.allclose(donor_pool.donor_weights(np.array([0.5]), np.array([[0.5, 0.5, 0.9]]), np.ones(1)), [0.5, 0.5, 0])


def test_control_group_follows_from_its_donors(spark, small):
    found = donor_pool.weighted_control_group(spark, small).toPandas()
    assert found.span.is_unique and ((found.actual - found.control_rate) * 100 - found.lift_points).abs().max() < 1e-9
    total = cohort_jobs.member_activation(spark, small).count()
    assert found.members.sum() == total
