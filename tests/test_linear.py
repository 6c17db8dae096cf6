"""Moment-based lasso and ridge against closed forms and direct NumPy solutions."""

import numpy as np
import pandas as pd
import pytest

from cohortcast.operators import linear as L


def _moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    z = np.column_stack([np.ones(len(y)), x, y])
    return z.T @ z


@pytest.fixture
def one_feature():
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 1, (60, 1))
    y = 0.1 + 0.5 * x[:, 0] + rng.normal(0, 0.05, 60)
    return x, y


def test_ridge_one_feature_closed_form(one_feature):
    x, y = one_feature
    xc, yc = x[:, 0] - x.mean(), y - y.mean()
    alphas = np.array([0.0001, 0.5, 3.0])
    w, b = L.ridge_path(_moments(x, y), alphas)
    want = (xc @ yc) / (xc @ xc + alphas)
    assert w[0] == pytest.approx(want, rel=1e-10)
    assert b == pytest.approx(y.mean() - x.mean() * want, rel=1e-10)


def test_lasso_one_feature_closed_form(one_feature):
    x, y = one_feature
    n = len(y)
    xc, yc = x[:, 0] - x.mean(), y - y.mean()
    sxy, sxx = xc @ yc, xc @ xc
    alphas = np.array([0.0001, 0.01, 0.05, 10.0])
    w, _ = L.lasso_path(_moments(x, y), alphas)
    want = np.sign(sxy) * np.maximum(np.abs(sxy) - n * alphas, 0) / sxx
    assert w[0] == pytest.approx(want, abs=1e-10)
    assert w[0, -1] == 0.0


def test_many_features_against_numpy():
    rng = np.random.default_rng(3)
    n, p = 200, 12
    x = rng.uniform(0, 1, (n, p))
    y = x @ rng.normal(0, 0.2, p) + rng.normal(0, 0.05, n)
    m = _moments(x, y)
    alpha = 0.7
    w, b = L.ridge_path(m, np.array([alpha]))
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + alpha * np.eye(p), xc.T @ yc)
    assert w[:, 0] == pytest.approx(want, rel=1e-9)
    # lasso: KKT conditions of SSE/(2n) + alpha*|w|
    a = 0.002
    wl, bl = L.lasso_path(m, np.array([a]))
    wl = wl[:, 0]
    grad = xc.T @ (yc - xc @ wl) / n
    nz = wl != 0
    assert np.allclose(grad[nz], a * np.sign(wl[nz]), atol=1e-8)
    assert np.all(np.abs(grad[~nz]) <= a + 1e-8)


def test_heldout_metrics_match_direct():
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, (30, 3))
    y = rng.uniform(0, 1, 30)
    w = rng.normal(0, 1, (3, 2))
    b = np.array([0.1, -0.2])
    sse = L.heldout_sse(_moments(x, y), w, b)
    direct = ((x @ w + b - y[:, None]) ** 2).sum(0)
    assert sse == pytest.approx(direct, rel=1e-10)
    assert L.heldout_tss(_moments(x, y)) == pytest.approx(((y - y.mean()) ** 2).sum(), rel=1e-10)


def test_distributed_moments_and_search(spark):
    rng = np.random.default_rng(11)
    n = 120
    pdf = pd.DataFrame({"f0": rng.uniform(0, 1, n), "f1": rng.uniform(0, 1, n)})
    pdf["label"] = 0.2 + 0.4 * pdf["f0"] + rng.normal(0, 0.02, n)
    pdf["fold10"] = np.repeat(np.arange(10), n // 10).astype("int32")
    df = spark.createDataFrame(pdf).repartition(4)
    moments = L.fold_moments(df, ["f0", "f1"], "fold10")
    targets = L.target_moments(moments, 10)
    alphas = np.array([0.001, 1.0])
    scores = {(r["fold"], r["alpha"]): r for r in L.cv_scores(targets, ["f0", "f1"], "ridge", alphas).collect()}
    x = pdf[["f0", "f1"]].to_numpy()
    y = pdf["label"].to_numpy()
    folds = pdf["fold10"].to_numpy()
    for f in range(10):
        tr, te = folds != f, folds == f
        xc, yc = x[tr] - x[tr].mean(0), y[tr] - y[tr].mean()
        w = np.linalg.solve(xc.T @ xc + 0.001 * np.eye(2), xc.T @ yc)
        b = y[tr].mean() - x[tr].mean(0) @ w
        sse = ((x[te] @ w + b - y[te]) ** 2).sum()
        assert scores[(f, 0.001)]["sse"] == pytest.approx(sse, rel=1e-8)
    coef = {r["feature"]: r["weight"] for r in L.coefficient_rows(targets, ["f0", "f1"], "lasso", np.array([0.0005])).collect()}
    assert coef["f0"] == pytest.approx(0.4, abs=0.02)


def test_alpha_grid():
    g = L.alpha_grid()
    assert len(g) == 10_000 and g[0] == 0.0001 and g[-1] == 10.0
