"""Lasso and ridge regression from distributed sufficient statistics.

Cross-validating 10,000 penalties per model is cheap once each fold is
summarised by its cross-product matrix ``Z'Z`` with ``Z = [1, features,
label]``:

1. Spark computes one ``(p+2) x (p+2)`` matrix per fold in a single pass:
   partial sums per partition (``mapInPandas``) and a grouped sum to finish.
   Its size depends on the number of features only, never on the rows.
2. A fold's training statistics are the total minus its own; each row of the
   fold table is exploded to the targets it trains, so no join is needed.
3. Each target (one per held-out fold, plus ``-1`` for the full fit) is solved
   in its own task with ``applyInPandas``: an eigendecomposition gives ridge at
   every penalty at once, and covariance coordinate descent with warm starts
   walks the lasso path from the largest penalty down (Friedman, Hastie and
   Tibshirani, 2010). Penalties at or above the largest covariance give the
   intercept-only lasso exactly and need no iterations.
4. Held-out squared error is ``v' (Z'Z)_fold v`` with ``v = [b, w, -1]``.

Objectives, intercept unpenalised, features unscaled:

* lasso: ``SSE / (2m) + alpha * sum|w|``
* ridge: ``SSE + alpha * sum w^2``
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHA_MIN = 0.0001
ALPHA_MAX = 10.0
ALPHA_COUNT = 10_000
FULL_FIT = -1
INTERCEPT = "(intercept)"


def alpha_grid(lo: float = ALPHA_MIN, hi: float = ALPHA_MAX, count: int = ALPHA_COUNT) -> np.ndarray:
    """Evenly spaced penalties from ``lo`` to ``hi``, both included."""
    return np.linspace(lo, hi, count)


def fold_moments(wide: DataFrame, features: list[str], fold_col: str) -> DataFrame:
    """Cross-product sums per fold: (fold, i, j, s) over Z = [1, features, label]."""
    names = ["_one"] + features + ["label"]
    q = len(names)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            z = np.column_stack(
                [np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in features]
                + [pdf["label"].to_numpy(dtype=float)]
            )
            folds = pdf[fold_col].to_numpy()
            for f in np.unique(folds):
                zz = z[folds == f]
                acc[int(f)] = acc.get(int(f), np.zeros((q, q))) + zz.T @ zz
        for f, m in acc.items():
            ii, jj = np.indices((q, q))
            yield pd.DataFrame({
                "fold": np.full(q * q, f, dtype=np.int32),
                "i": ii.ravel().astype(np.int32),
                "j": jj.ravel().astype(np.int32),
                "s": m.ravel(),
            })

    rows = wide.select(F.col(fold_col).cast("int").alias(fold_col), "label", *features)
    partials = rows.mapInPandas(partial, "fold int, i int, j int, s double")
    return partials.groupBy("fold", "i", "j").agg(F.sum("s").alias("s"))


def target_moments(moments: DataFrame, k: int) -> DataFrame:
    """(target, kind, i, j, s): training sums (all other folds) and held-out sums per target.

    Target ``-1`` trains on every fold and has no held-out part.
    """
    targets = F.array(*[F.lit(t) for t in range(FULL_FIT, k)])
    train = (
        moments.select(
            F.explode(F.array_remove(targets, F.col("fold"))).alias("target"), "i", "j", "s"
        )
        .groupBy("target", "i", "j")
        .agg(F.sum("s").alias("s"))
        .withColumn("kind", F.lit("train"))
    )
    test = moments.select(F.col("fold").alias("target"), "i", "j", "s").withColumn("kind", F.lit("test"))
    return train.unionByName(test)


def _matrices(pdf: pd.DataFrame, q: int) -> tuple[np.ndarray, np.ndarray | None]:
    out = {}
    for kind, part in pdf.groupby("kind"):
        m = np.zeros((q, q))
        m[part["i"].to_numpy(), part["j"].to_numpy()] = part["s"].to_numpy()
        out[kind] = m
    return out["train"], out.get("test")


def _centred(m: np.ndarray):
    """n, feature means, label mean, centred Sxx and Sxy from Z'Z."""
    n = m[0, 0]
    sx = m[0, 1:-1]
    sy = m[0, -1]
    xbar = sx / n
    ybar = sy / n
    sxx = m[1:-1, 1:-1] - n * np.outer(xbar, xbar)
    sxy = m[1:-1, -1] - n * xbar * ybar
    return n, xbar, ybar, sxx, sxy


def ridge_path(m: np.ndarray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge weights (p x A) and intercepts (A) at every penalty, from training Z'Z."""
    n, xbar, ybar, sxx, sxy = _centred(m)
    lam, qv = np.linalg.eigh((sxx + sxx.T) / 2)
    lam = np.clip(lam, 0.0, None)
    c = qv.T @ sxy
    w = qv @ (c[:, None] / (lam[:, None] + alphas[None, :]))
    b = ybar - xbar @ w
    return w, b


def lasso_path(m: np.ndarray, alphas: np.ndarray, tol: float = 1e-12, max_sweeps: int = 100_000):
    """Lasso weights (p x A) and intercepts (A) at every penalty, from training Z'Z.

    Coordinate descent on the centred covariance, warm-started from the next
    larger penalty. Features with no variance in the training rows keep a
    weight of exactly zero.
    """
    n, xbar, ybar, sxx, sxy = _centred(m)
    g = sxx / n
    c = sxy / n
    p = len(c)
    diag = np.diag(g).copy()
    active = diag > 1e-15
    order = np.argsort(-alphas)
    weights = np.zeros((p, len(alphas)))
    w = np.zeros(p)
    grad = np.zeros(p)  # g @ w
    cmax = np.max(np.abs(c[active])) if active.any() else 0.0
    for a_idx in order:
        alpha = alphas[a_idx]
        if alpha >= cmax and not w.any():
            continue
        for _ in range(max_sweeps):
            biggest = 0.0
            for j in np.flatnonzero(active):
                old = w[j]
                rho = c[j] - grad[j] + diag[j] * old
                new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
                if new != old:
                    delta = new - old
                    grad += g[:, j] * delta
                    w[j] = new
                    biggest = max(biggest, abs(delta) * np.sqrt(diag[j]))
            if biggest < tol:
                break
        weights[:, a_idx] = w
    intercepts = ybar - xbar @ weights
    return weights, intercepts


def heldout_sse(test: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared error on the held-out fold at every penalty: v' (Z'Z) v, v = [b, w, -1]."""
    v = np.vstack([b[None, :], w, -np.ones((1, w.shape[1]))])
    return np.einsum("ia,ia->a", v, test @ v)


def heldout_tss(test: np.ndarray) -> float:
    n = test[0, 0]
    return float(test[-1, -1] - test[0, -1] ** 2 / n) if n > 0 else 0.0


def _solver(model: str):
    return lasso_path if model == "lasso" else ridge_path


def cv_scores(targets: DataFrame, features: list[str], model: str, alphas: np.ndarray) -> DataFrame:
    """Per fold and penalty: n_days, held-out SSE and total sum of squares."""
    q = len(features) + 2
    solve = _solver(model)

    def per_target(pdf: pd.DataFrame) -> pd.DataFrame:
        target = int(pdf["target"].iloc[0])
        train, test = _matrices(pdf, q)
        if target == FULL_FIT or test is None:
            return pd.DataFrame({c: [] for c in ("fold", "alpha", "n_days", "sse", "tss")})
        w, b = solve(train, alphas)
        sse = heldout_sse(test, w, b)
        return pd.DataFrame({
            "fold": np.full(len(alphas), target, dtype=np.int32),
            "alpha": alphas,
            "n_days": np.full(len(alphas), int(round(test[0, 0])), dtype=np.int64),
            "sse": np.maximum(sse, 0.0),
            "tss": np.full(len(alphas), max(heldout_tss(test), 0.0)),
        })

    return targets.groupBy("target").applyInPandas(
        per_target, "fold int, alpha double, n_days long, sse double, tss double"
    )


def fold_metrics(scores: DataFrame) -> DataFrame:
    """Add mse and r2 (1 - SSE/TSS; for a constant fold 1 if exact, else 0)."""
    mse = F.col("sse") / F.col("n_days")
    r2 = F.when(F.col("tss") > 1e-12, 1 - F.col("sse") / F.col("tss")).otherwise(
        F.when(F.col("sse") <= 1e-18, 1.0).otherwise(0.0)
    )
    return scores.withColumn("mse", mse).withColumn("r2", r2)


def coefficient_rows(targets: DataFrame, features: list[str], model: str, alphas: np.ndarray,
                     nonzero_only: bool = False) -> DataFrame:
    """Weights fitted on all fit days: (alpha, feature, weight), intercept included."""
    q = len(features) + 2
    solve = _solver(model)
    names = np.array(features + [INTERCEPT], dtype=object)

    def per_target(pdf: pd.DataFrame) -> pd.DataFrame:
        if int(pdf["target"].iloc[0]) != FULL_FIT:
            return pd.DataFrame({"alpha": [], "feature": [], "weight": []})
        train, _ = _matrices(pdf, q)
        w, b = solve(train, alphas)
        full = np.vstack([w, b[None, :]])  # (p+1) x A
        a_idx, f_idx = np.meshgrid(np.arange(len(alphas)), np.arange(len(names)), indexing="xy")
        keep = np.ones_like(full, dtype=bool)
        if nonzero_only:
            keep = full != 0.0
            keep[-1, :] = True
        return pd.DataFrame({
            "alpha": alphas[a_idx[keep]],
            "feature": names[f_idx[keep]],
            "weight": full[keep],
        })

    return targets.where(F.col("target") == FULL_FIT).groupBy("target").applyInPandas(
        per_target, "alpha double, feature string, weight double"
    )


def predict_linear(long_features: DataFrame, coefficients: DataFrame, name: str) -> DataFrame:
    """Intercept plus sum of weight x value per day, as a join with the coefficient table.

    ``coefficients`` has (feature, weight) including the intercept row; the
    result has start_dt and ``name``. Days with a null feature value get NULL.
    """
    w = coefficients.where(F.col("feature") != INTERCEPT).select("feature", "weight")
    b = coefficients.where(F.col("feature") == INTERCEPT).select(F.col("weight").alias("_b"))
    terms = long_features.join(F.broadcast(w), "feature", "inner")
    summed = terms.groupBy("start_dt").agg(
        F.sum(F.col("weight") * F.col("value")).alias("_s"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
    )
    from cohortcast.operators.util import with_scalars

    return with_scalars(summed, b).select(
        "start_dt", F.when(F.col("_has_null") == 0, F.col("_s") + F.col("_b")).alias(name)
    )
