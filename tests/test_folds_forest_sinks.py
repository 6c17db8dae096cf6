import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortcast.operators import forest as RF
from cohortcast.operators.encoding import FeatureEncoding, encode_long, fit_encoding
from cohortcast.operators.folds import contiguous_folds
from cohortcast.sources.sinks import publish, read_published
from cohortcast.sources.tables import InputSchemaError, read_input


def test_contiguous_fold_sizes(spark):
    days = spark.createDataFrame([(dt.date(2020, 1, 1) + dt.timedelta(days=i),) for i in range(715)], "start_dt date")
    rows = contiguous_folds(days).orderBy("start_dt").collect()
    five = [sum(1 for r in rows if r["fold5"] == k) for k in range(5)]
    ten = [sum(1 for r in rows if r["fold10"] == k) for k in range(10)]
    assert five == [143] * 5
    assert ten == [72] * 5 + [71] * 5
    assert [r["fold5"] for r in rows] == sorted(r["fold5"] for r in rows)


def test_encoding_unseen_levels_are_zero(spark):
    rows = [(dt.date(2021, 1, 3), 2021, 1, 1, 0.5, "train"), (dt.date(2022, 3, 2), 2022, 9, 4, 0.2, "validation"),
            (dt.date(2023, 12, 31), 2023, 53, 1, 0.1, "score")]
    daily = spark.createDataFrame(rows, "start_dt date, yr int, wk_of_yr int, day_of_wk int, pct_save_in_mo1 double, period string")
    for c in ("pct_erp_in_mo1", "pct_crossplatform_in_mo1", "pct_ck_start", "pct_monthly_start", "pct_wau"):
        daily = daily.withColumn(c, daily["pct_save_in_mo1"])
    enc = fit_encoding(daily)
    assert len(enc.names) == 5 + 2 + 2 + 2
    long = encode_long(daily, enc).where("period = 'score'").collect()
    assert len(long) == len(enc.names)
    vals = {r["feature"]: r["value"] for r in long}
    assert vals["yr_2021"] == 0.0 and vals["yr_2022"] == 0.0 and vals["day_of_wk_1"] == 1.0
    assert FeatureEncoding.from_frame(enc.to_frame(spark)) == enc


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(1)
    n = 200
    x = rng.uniform(0, 1, n)
    pdf = pd.DataFrame({"start_dt": [dt.date(2020, 3, 16) + dt.timedelta(days=i) for i in range(n)],
                        "pct_save_in_mo1": x, "noise": rng.uniform(0, 1, n)})
    pdf["label"] = 0.1 + 0.5 * (pdf["pct_save_in_mo1"] > 0.5) + rng.normal(0, 0.01, n)
    pdf["fold5"] = (np.arange(n) * 5 // n).astype("int32")
    return spark.createDataFrame(pdf)


NAMES = ["pct_save_in_mo1", "noise"]


def predicted(rows, forest):
    return [r["prediction"] for r in RF.predict(rows, forest, NAMES).orderBy("start_dt").collect()]


def test_forest_laws(planted):
    first = predicted(planted, RF.fit_forest(planted, NAMES, RF.ForestParams(2, 0.5, 0.02, 0.0), trees=20))
    again = predicted(planted.repartition(3), RF.fit_forest(planted.repartition(3), NAMES, RF.ForestParams(2, 0.5, 0.02, 0.0), trees=20))
    assert first == again
    labels = np.array([r["label"] for r in planted.orderBy("start_dt").collect()])
    assert labels.min() - 1e-12 <= min(first) and max(first) <= labels.max() + 1e-12
    assert RF.r2(np.array(first), labels) > 0.9
    stump = RF.fit_forest(planted, NAMES, RF.ForestParams(2, 0.5, 0.02, 1.0), trees=20)
    assert len({round(p, 12) for p in predicted(planted, stump)}) == 1
    with_null = planted.withColumn("noise", F.lit(None).cast("double"))
    assert all(labels.min() <= p <= labels.max() for p in predicted(with_null, stump))


def best_split(x, y, weight, leaf):
    """The least squared error after one split, by trying every one."""
    def error(rows):
        return (weight[rows] * (y[rows] - np.average(y[rows], weights=weight[rows])) ** 2).sum()

    found = [np.inf]
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= leaf:
                found.append(error(left) + error(~left))
    return min(found)


def test_trees_split_and_prune_as_trying_everything_does():
    rng = np.random.default_rng(3)
    x, y = np.round(rng.random((40, 3)), 1), rng.random(40)
    grown = RF.Trees(x, y, RF.Growth(features=3, leaf=4, split=8), 5, range(6))
    for tree in range(6):
        weight = RF.draws(5, tree, 40)
        drawn = weight > 0
        child = grown.below[tree]
        assert np.isclose(40 * (grown.loss[child] + grown.loss[child + 1]), best_split(x[drawn], y[drawn], weight[drawn], 4))
        assert np.isclose(grown.value[tree], np.average(y, weights=weight))

    def subtrees(node):
        """Squared error and leaves of every way to prune a branch."""
        yield grown.loss[node], 1
        if grown.below[node] >= 0:
            right = list(subtrees(grown.below[node] + 1))
            yield from ((a + c, b + d) for a, b in subtrees(grown.below[node]) for c, d in right)

    def pruned(node, ends):
        if ends[node]:
            return grown.loss[node], 1
        return tuple(map(sum, zip(pruned(grown.below[node], ends), pruned(grown.below[node] + 1, ends))))

    for alpha in (0.0005, 0.002, 0.01):
        ends = grown.leaves(alpha)
        for tree in range(6):
            error, leaves = pruned(tree, ends)
            assert np.isclose(error + alpha * leaves, min(e + alpha * n for e, n in subtrees(tree)))


def test_search_scores_as_forests_fitted_one_by_one(planted):
    grid = [RF.ForestParams(s, f, 0.02, a) for s in (2, 4, 60) for f in (0.5, 1.0) for a in (0.0, 0.001, 0.2)]
    found = RF.grid_search(planted, NAMES, grid, "fold5", trees=10).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, len(grid) + 1))
    order = [(-r["mean_r2"], grid.index(RF.ForestParams(r["min_samples_split"], r["max_features"], r["min_samples_leaf"], r["ccp_alpha"]))) for r in found]
    assert order == sorted(order)
    for score, i in order[::5]:
        alone = []
        for fold in range(5):
            test = planted.where(f"fold5 = {fold}")
            forest = RF.fit_forest(planted.where(f"fold5 != {fold}"), NAMES, grid[i], trees=10)
            alone.append(RF.r2(np.array(predicted(test, forest)), np.array([r["label"] for r in test.orderBy("start_dt").collect()])))
        assert np.isclose(-score, np.mean(alone))


def test_study_grid_size():
    assert len(RF.study_grid()) == 2500


def test_a_published_table_has_one_copy(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_published(spark, table) is None
    for n in (3, 5, 0, 4):
        publish(spark.range(n), table)
        assert spark.read.parquet(table).count() == read_published(spark, table).count() == n

    def fail(i):
        raise ValueError(i)

    with pytest.raises(Exception, match="ValueError"):
        publish(spark.range(9).select(F.udf(fail)("id")), table)
    publish(spark.read.parquet(table).where("id > 0"), table)
    assert spark.read.parquet(table).count() == 3


def test_missing_column_is_rejected(spark, tmp_path):
    path = tmp_path / "plans.parquet"
    spark.createDataFrame([(1, "iOS")], "subscriber_id long, platform string").write.parquet(str(path))
    with pytest.raises(InputSchemaError):
        read_input(spark, str(tmp_path), "plans")
