"""A control group from the same days: members of other platforms, weighted to follow those of the studied one."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.features import all_start_dates
from cohortcast.sources.tables import read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

OTHER_PLATFORMS = ("web", "android")
#: Days of start dates that are compared together.
SPAN = 28


def donor_weights(target: np.ndarray, donors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Weights from 0 up with sum 1 by which ``donors`` (span by donor) come closest to ``target``, each span counting by its rows.

    Of equally close weights those with the least sum of squares. There are few
    donors, so every choice of those that take part is tried: among them the
    nearest point with sum 1 is a plain least-squares problem.
    """
    best: tuple[float, float, np.ndarray] | None = None
    scale = np.sqrt(rows)
    for size in range(1, donors.shape[1] + 1):
        even = np.full(size, 1 / size)
        balance = np.linalg.svd(np.ones((1, size)))[2][1:].T  # directions that keep the sum
        for chosen in map(list, combinations(range(donors.shape[1]), size)):
            own = donors[:, chosen]
            weights = even + balance @ np.linalg.lstsq(scale[:, None] * (own @ balance), scale * (target - own @ even), rcond=1e-10)[0]
            if weights.min() < -1e-12:
                continue
            gap = float((rows * (target - own @ weights) ** 2).sum())
            norm = float((weights**2).sum())
            if best is None or gap < best[0] - 1e-12 or gap <= best[0] + 1e-12 and norm < best[1] - 1e-12:
                full = np.zeros(donors.shape[1])
                full[chosen] = weights.clip(0)
                best = gap, norm, full
    return best[2]


def weighted_control_group(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """Activation in each 28-day span of start dates against that of weighted members of other platforms.

    Members are counted by span, platform, product and billing; only these
    counts, one for each span and kind of member, leave the cluster.
    """
    inputs = read_inputs(spark, data_dir)
    rows = [all_start_dates(inputs, replace(spec, platform=p)).activation for p in (spec.platform, *OTHER_PLATFORMS)]
    counts = reduce(DataFrame.unionByName, rows).groupBy(
        F.floor(F.datediff("start_dt", F.lit(spec.score_start)) / SPAN).cast("int").alias("span"), "platform", "entitlement",
        F.coalesce(F.col("billing_frequency") == spec.monthly_billing, F.lit(False)).alias("monthly"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("activated").alias("a")).toPandas()
    counts["span"] = counts["span"].astype(int)

    own = counts[counts.platform == spec.platform].groupby("span")[["n", "a"]].sum().sort_index()
    spans = own.index.to_numpy()
    before = spans < 0
    rates = []
    for _, donor in counts[counts.platform != spec.platform].groupby(["platform", "entitlement", "monthly"]):
        earlier = donor[donor.span < 0]
        if len(earlier):
            known = donor.set_index("span")
            rates.append((known["a"] / known["n"]).reindex(spans).fillna(earlier["a"].sum() / earlier["n"].sum()).to_numpy(float))
    control = [None] * len(spans)
    if rates:
        donors = np.stack(rates, 1)
        actual = (own["a"] / own["n"]).to_numpy(float)
        control = (donors @ donor_weights(actual[before], donors[before], own["n"].to_numpy(float)[before])).tolist()
    found = spark.createDataFrame(
        [(int(s), int(n), int(a), c) for s, n, a, c in zip(spans, own["n"], own["a"], control)], "span int, members long, a long, control_rate double")
    return found.select(
        "span", F.date_add(F.lit(spec.score_start), F.col("span") * SPAN).alias("span_start"), "members", (F.col("a") / F.col("members")).alias("actual"),
        "control_rate").withColumn("lift_points", (F.col("actual") - F.col("control_rate")) * 100)
