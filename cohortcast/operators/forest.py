"""Random forest regression over daily features, and its four-parameter grid search.

A daily table has one row per calendar day, so it fits any task, while a search
takes thousands of forests of hundreds of trees. Work is therefore dealt out by
forests and batches of trees: every task gets the days and grows its own trees,
all of a batch level by level. MLlib distributes the rows of a single forest
instead and needs dozens of jobs for each; it also can't prune trees.

Parameters have their usual meanings:

* ``max_features`` is the share of features tried at a split, rounded down. If
  none of them can part a node, further ones are tried until one can.
* ``min_samples_leaf`` and ``min_samples_split`` count the days in a node;
  integers are counts, floats shares of the fitted days. A day drawn several
  times by the bootstrap counts once.
* ``ccp_alpha`` prunes each grown tree by minimal cost complexity: of all its
  subtrees the smallest stays that minimises mean squared error plus alpha for
  each leaf. An alpha of 0 prunes nothing.

A fitted forest is a table of nodes, which is stored and read like any other.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEED = 10419491
#: Trees that a task grows together.
BATCH = 100
#: Distinct values by which a feature can be split; beyond that, quantiles are used.
MAX_CUTS = 255
#: One row per calendar day for two centuries. Larger tables aren't daily and don't belong here.
MOST_DAYS = 75_000

NODES = (
    "tree int, node int, feature string, threshold double, below int, above int, value double, loss_decrease double"
)


@dataclass(frozen=True)
class ForestParams:
    """``min_samples_leaf`` and ``min_samples_split``: integers are day counts, floats shares of the fitted days."""

    min_samples_split: float = 2
    max_features: float = 0.5
    min_samples_leaf: float = 0.02
    ccp_alpha: float = 0.0


def row_count(size: float, n_rows: int) -> int:
    """A node size as rows: integers are counts, floats shares of ``n_rows``, rounded up."""
    return max(1, size if isinstance(size, int) else math.ceil(size * n_rows - 1e-9))


# The study's grid, last parameter varying fastest.
MIN_SAMPLES_SPLIT = (2, 4, 6, 8, 10)
MAX_FEATURES = (0.4, 0.45, 0.5, 0.55, 0.6)
MIN_SAMPLES_LEAF = (0.01, 0.015, 0.02, 0.025, 0.03)
CCP_ALPHA_COUNT = 20


def study_grid() -> list[ForestParams]:
    alphas = [float(a) for a in np.linspace(0.0, 1.0, CCP_ALPHA_COUNT)]
    return [
        ForestParams(s, f, l, a)
        for s, f, l, a in itertools.product(MIN_SAMPLES_SPLIT, MAX_FEATURES, MIN_SAMPLES_LEAF, alphas)
    ]


@dataclass(frozen=True)
class Growth:
    """Parameters as counts for one set of fitted days. Equal ones grow equal trees."""

    features: int
    leaf: int
    split: int

    @staticmethod
    def of(params: ForestParams, n_rows: int, n_features: int) -> "Growth":
        leaf = row_count(params.min_samples_leaf, n_rows)
        split = max(row_count(params.min_samples_split, n_rows), 2 * leaf)
        return Growth(max(1, math.floor(params.max_features * n_features + 1e-9)), leaf, split)


def draws(seed: int, tree: int, n_rows: int) -> np.ndarray:
    """How often each day, in date order, is in the bootstrap sample of a tree."""
    return np.bincount(np.random.default_rng([seed, tree]).integers(n_rows, size=n_rows), minlength=n_rows)


def _cuts(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) > MAX_CUTS + 1:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, MAX_CUTS + 1), method="nearest"))
    return (distinct[1:] + distinct[:-1]) / 2


class Trees:
    """A batch of regression trees in flat arrays; the first nodes are the roots, and children follow their parents."""

    def __init__(self, x: np.ndarray, y: np.ndarray, growth: Growth, seed: int, trees: range):
        n, p = x.shape
        cuts = [_cuts(x[:, f]) for f in range(p)]
        bins = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])
        order = np.random.default_rng([seed, trees.start, trees.stop, 1])
        counts = np.stack([draws(seed, t, n) for t in trees])
        node, row = np.nonzero(counts)
        weight = counts[node, row].astype(float)
        parts: dict[str, list[np.ndarray]] = {k: [] for k in ("tree", "feature", "threshold", "below", "value", "loss")}
        tree, first, self.levels = np.arange(len(trees)), 0, []
        while len(tree):
            k = len(tree)
            days, total, summed, squares = (np.bincount(node, v, k) for v in (None, weight, weight * y[row], weight * y[row] ** 2))
            loss = np.maximum(squares - summed**2 / total, 0)
            parting = np.flatnonzero((days >= growth.split) & (loss > 1e-12 * np.maximum(squares, 1e-12)))
            feature, threshold, below = np.full(k, -1), np.zeros(k), np.full(k, -1)
            inside = np.isin(node, parting)
            node, row, weight = np.searchsorted(parting, node[inside]), row[inside], weight[inside]
            best, cut = self._splits(bins, cuts, node, row, weight, y, growth.leaf, days[parting], total[parting], summed[parting])
            rank = order.random(best.shape).argsort(1).argsort(1)
            tried = np.where(rank < growth.features, best, -np.inf)
            later = np.where(np.isfinite(best), rank, p).argmin(1)
            chosen = np.where(np.isfinite(tried).any(1), tried.argmax(1), later)
            at = np.arange(len(parting))
            split = np.isfinite(best[at, chosen])
            parting, chosen, at = parting[split], chosen[split], at[split]
            feature[parting] = chosen
            place = cut[at, chosen]
            threshold[parting] = [cuts[f][c] for f, c in zip(chosen, place)]
            below[parting] = first + k + 2 * np.arange(len(parting))
            for name, value in (("tree", tree), ("feature", feature), ("threshold", threshold), ("below", below), ("value", summed / total), ("loss", loss / n)):
                parts[name].append(value)
            self.levels.append(slice(first, first + k))
            first, tree = first + k, np.repeat(tree[parting], 2)
            new = np.full(len(best), -1)
            new[at] = np.arange(len(at))
            node = new[node]
            row, weight, node = row[node >= 0], weight[node >= 0], node[node >= 0]
            node = 2 * node + (bins[chosen[node], row] > place[node]) if len(node) else node
        for name, values in parts.items():
            setattr(self, name, np.concatenate(values))
        self.roots = np.arange(len(trees))
        self.numbers = np.array(trees)[self.tree]

    @staticmethod
    def _splits(bins, cuts, node, row, weight, y, leaf, days, total, summed) -> tuple[np.ndarray, np.ndarray]:
        """For each node and feature the best split's score, larger for a smaller squared error, and its cut."""
        k, p = len(days), len(cuts)
        best, cut = np.full((k, p), -np.inf), np.zeros((k, p), int)
        weighted = weight * y[row]
        for f in range(p):
            width = len(cuts[f]) + 1
            if width == 1 or not k:
                continue
            at = node * width + bins[f, row]
            left = [np.bincount(at, v, k * width).reshape(k, width)[:, :-1].cumsum(1) for v in (None, weight, weighted)]
            fits = (left[0] >= leaf) & (days[:, None] - left[0] >= leaf)
            with np.errstate(divide="ignore", invalid="ignore"):
                score = left[2] ** 2 / left[1] + (summed[:, None] - left[2]) ** 2 / (total[:, None] - left[1])
            score = np.where(fits, score, -np.inf)
            cut[:, f] = score.argmax(1)
            best[:, f] = score[np.arange(k), cut[:, f]]
        return best, cut

    def leaves(self, alpha: float) -> np.ndarray:
        """Which nodes end their branch once the trees are pruned with ``alpha``."""
        ends = self.below < 0
        if alpha > 0:
            cost = self.loss + alpha
            for level in reversed(self.levels):
                own = np.arange(level.start, level.stop)[~ends[level]]
                branch = cost[self.below[own]] + cost[self.below[own] + 1]
                kept = branch < cost[own] - 1e-12
                ends[own[~kept]] = True
                cost[own[kept]] = branch[kept]
        return ends

    def predict(self, x: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What each tree says of each row."""
        at = np.repeat(self.roots[:, None], len(x), 1)
        row = np.arange(len(x))[None, :]
        while (going := ~ends[at]).any():
            above = x[row, self.feature[at]] > self.threshold[at]
            at = np.where(going, self.below[at] + above, at)
        return self.value[at]

    def table(self, ends: np.ndarray, names: list[str]) -> pd.DataFrame:
        """The nodes that pruning leaves."""
        kept = np.zeros(len(ends), bool)
        kept[self.roots] = True
        for level in self.levels:
            own = np.arange(level.start, level.stop)
            own = own[kept[own] & ~ends[own]]
            kept[self.below[own]] = kept[self.below[own] + 1] = True
        below = np.where(ends, -1, self.below)
        decrease = np.where(ends, 0, self.loss - self.loss[below] - self.loss[below + 1])
        return pd.DataFrame({
            "tree": self.numbers, "node": np.arange(len(ends)), "feature": np.where(ends, None, np.array(names, object)[self.feature]),
            "threshold": self.threshold, "below": below, "above": np.where(ends, -1, below + 1), "value": self.value, "loss_decrease": decrease,
        })[kept]


def _batches(trees: int) -> list[range]:
    return [range(a, min(a + BATCH, trees)) for a in range(0, trees, BATCH)]


def _dealt(spark: SparkSession, tasks: int) -> DataFrame:
    """Numbers from 0, each in a task of its own."""
    return spark.range(0, tasks, 1, max(1, tasks))


def days_of(train: DataFrame, features: list[str], *more: str) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Features and labels of a daily table in date order, and further columns."""
    days = train.select("start_dt", "label", *features, *more).limit(MOST_DAYS + 1).toPandas().sort_values("start_dt")
    if len(days) > MOST_DAYS:
        raise ValueError(f"a daily table has at most {MOST_DAYS} rows")
    return days[features].to_numpy(float), days["label"].to_numpy(float), days[["start_dt", *more]]


def fit_forest(train: DataFrame, features: list[str], params: ForestParams, trees: int = 500, seed: int = SEED) -> DataFrame:
    """The nodes of a forest fitted on ``train`` (start_dt, label and features without nulls).

    One row of tree -1 for each feature holds its mean, by which a null is replaced in predictions.
    """
    spark = train.sparkSession
    x, y, _ = days_of(train, features)
    if not len(y):
        raise ValueError("a forest needs at least one fitted day")
    growth = Growth.of(params, *x.shape)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i in itertools.chain.from_iterable(b["id"] for b in batches):
            grown = Trees(x, y, growth, seed, _batches(trees)[i])
            yield grown.table(grown.leaves(params.ccp_alpha), features)

    means = spark.createDataFrame([(-1, -1, f, None, -1, -1, float(m), 0.0) for f, m in zip(features, x.mean(0))], NODES)
    return _dealt(spark, len(_batches(trees))).mapInPandas(grow, NODES).union(means)


def predict(rows: DataFrame, forest: DataFrame, features: list[str]) -> DataFrame:
    """``rows`` with the forest's ``prediction``, the mean of its trees. A null feature counts as its mean over the fitted days."""
    nodes = forest.toPandas()
    filler = nodes[nodes.tree < 0].set_index("feature")["value"]
    nodes = nodes[nodes.tree >= 0].sort_values(["tree", "node"], ignore_index=True)
    place = pd.Series(nodes.index, pd.MultiIndex.from_frame(nodes[["tree", "node"]]))
    inner = nodes.below >= 0
    below, above = np.zeros(len(nodes), int), np.zeros(len(nodes), int)
    for side, to in (("below", below), ("above", above)):
        to[inner] = place.loc[pd.MultiIndex.from_frame(nodes.loc[inner, ["tree", side]])].to_numpy()
    feature = np.where(inner, nodes.feature.map({f: i for i, f in enumerate(features)}).fillna(0), 0).astype(int)
    threshold, value, ends = nodes.threshold.to_numpy(float), nodes.value.to_numpy(float), ~inner.to_numpy()
    roots = np.flatnonzero(~nodes.tree.duplicated())
    means = filler.reindex(features).to_numpy(float)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["_features"].tolist(), float).reshape(len(batch), len(features))
            x = np.where(np.isnan(x), means, x)
            at, row = np.repeat(roots[:, None], len(x), 1), np.arange(len(x))[None, :]
            while (going := ~ends[at]).any():
                at = np.where(going, np.where(x[row, feature[at]] > threshold[at], above[at], below[at]), at)
            yield batch.drop(columns="_features").assign(prediction=value[at].mean(0))

    given = rows.withColumn("_features", F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in features]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return given.mapInPandas(score, f"{schema}, prediction double")


def r2(predicted: np.ndarray, actual: np.ndarray) -> float:
    """1 - SSE / total sum of squares about the mean; for constant labels 1 if they are met exactly, else 0."""
    error, spread = ((predicted - actual) ** 2).sum(), ((actual - actual.mean()) ** 2).sum()
    return float(1 - error / spread) if spread > 1e-12 else float(error <= 1e-18)


def grid_search(data: DataFrame, features: list[str], grid: list[ForestParams], fold_col: str, trees: int, seed: int = SEED) -> DataFrame:
    """Mean held-out R-squared of each candidate and its rank; ties go to the earlier one.

    Candidates that grow equal trees on a fold share them, and all alphas are
    pruned from the same trees. Each task takes one such forest.
    """
    spark = data.sparkSession
    x, y, more = days_of(data, features, fold_col)
    fold = more[fold_col].to_numpy()
    forests: dict[tuple, list[tuple[int, float]]] = {}
    for i, params in enumerate(grid):
        for f in np.unique(fold):
            growth = Growth.of(params, int((fold != f).sum()), len(features))
            forests.setdefault((int(f), growth), []).append((i, params.ccp_alpha))
    tasks = list(forests.items())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i in itertools.chain.from_iterable(b["id"] for b in batches):
            (held, growth), candidates = tasks[i]
            test = fold == held
            alphas = sorted({a for _, a in candidates})
            sums = dict.fromkeys(alphas, 0.0)
            for batch in _batches(trees):
                grown = Trees(x[~test], y[~test], growth, seed, batch)
                for alpha in alphas:
                    sums[alpha] = sums[alpha] + grown.predict(x[test], grown.leaves(alpha)).sum(0)
            scores = {a: r2(total / trees, y[test]) for a, total in sums.items()}
            yield pd.DataFrame([(c, scores[a]) for c, a in candidates], columns=["candidate", "r2"])

    means = _dealt(spark, len(tasks)).mapInPandas(score, "candidate int, r2 double").groupBy("candidate").agg(F.avg("r2").alias("mean_r2"))
    listed = spark.createDataFrame(
        [(i, int(p.min_samples_split), p.max_features, p.min_samples_leaf, p.ccp_alpha) for i, p in enumerate(grid)],
        "candidate int, min_samples_split int, max_features double, min_samples_leaf double, ccp_alpha double")
    rank = F.row_number().over(Window.orderBy(F.desc("mean_r2"), "candidate"))  # over the grid's points
    return listed.join(means, "candidate").withColumn("rank", rank).drop("candidate")


def out_of_bag(train: DataFrame, features: list[str], params: ForestParams, trees: int = 500, seed: int = SEED) -> DataFrame:
    """For each fitted day the number of trees whose sample lacked it, and the sum of their predictions."""
    spark = train.sparkSession
    x, y, days = days_of(train, features)
    growth = Growth.of(params, *x.shape)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i in itertools.chain.from_iterable(b["id"] for b in batches):
            grown = Trees(x, y, growth, seed, _batches(trees)[i])
            lacking = np.stack([draws(seed, t, len(y)) == 0 for t in _batches(trees)[i]])
            said = grown.predict(x, grown.leaves(params.ccp_alpha))
            yield pd.DataFrame({"start_dt": days["start_dt"], "trees": lacking.sum(0), "total": np.where(lacking, said, 0).sum(0)})

    found = _dealt(spark, len(_batches(trees))).mapInPandas(score, "start_dt date, trees int, total double")
    return found.groupBy("start_dt").agg(F.sum("trees").cast("int").alias("oob_trees"), F.sum("total").alias("total"))
