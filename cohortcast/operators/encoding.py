"""One-hot calendar encoding learned once and reused for every later scoring run.

Levels are learned from training and validation days only. The encoding is a
small ordered list of feature names (five covariates plus at most 7 weekday,
54 week and a handful of year indicators), bounded by the calendar rather than
by the data, so it is kept as metadata next to the fitted models. Applying it
is a plain projection: no level is dropped, and a scoring day whose level was
never seen gets zeros in every indicator of that group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.operators.features import COVARIATES, LABEL

GROUPS = ("day_of_wk", "wk_of_yr", "yr")


@dataclass(frozen=True)
class FeatureEncoding:
    covariates: tuple[str, ...]
    levels: tuple[tuple[str, int], ...]  # (group, level) in feature order

    @property
    def names(self) -> list[str]:
        return list(self.covariates) + [f"{g}_{v}" for g, v in self.levels]

    def columns(self) -> list[Column]:
        """Feature expressions over a daily feature row, in feature order."""
        cov = [F.col(c).cast("double").alias(c) for c in self.covariates]
        ind = [
            F.when(F.col(g) == F.lit(v), 1.0).otherwise(0.0).alias(f"{g}_{v}")
            for g, v in self.levels
        ]
        return cov + ind

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, c, None, None) for i, c in enumerate(self.covariates)]
        rows += [(len(self.covariates) + i, f"{g}_{v}", g, v) for i, (g, v) in enumerate(self.levels)]
        schema = "position int, feature string, grp string, level int"
        return spark.createDataFrame(rows, schema)

    @staticmethod
    def from_frame(df: DataFrame) -> "FeatureEncoding":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        cov = tuple(r["feature"] for r in rows if r["grp"] is None)
        lv = tuple((r["grp"], int(r["level"])) for r in rows if r["grp"] is not None)
        return FeatureEncoding(cov, lv)


def fit_encoding(daily: DataFrame) -> FeatureEncoding:
    """Learn indicator levels from training and validation days.

    Only the distinct calendar levels reach the driver: at most a few dozen
    values, whatever the size of the data.
    """
    fit = daily.where(F.col("period").isin("train", "validation"))
    stacked = fit.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.col(g).cast("int").alias("level")) for g in GROUPS
    ])).alias("s")).select("s.*").where(F.col("level").isNotNull()).distinct()
    found = {(r["grp"], r["level"]) for r in stacked.collect()}
    levels = tuple((g, v) for g in GROUPS for v in sorted(lv for gg, lv in found if gg == g))
    return FeatureEncoding(COVARIATES, levels)


def encode_wide(daily: DataFrame, enc: FeatureEncoding) -> DataFrame:
    """start_dt, period, label and one double column per feature."""
    return daily.select("start_dt", "period", F.col(LABEL).alias("label"), *enc.columns())


def encode_long(daily: DataFrame, enc: FeatureEncoding, with_label: bool = True) -> DataFrame:
    """One row per day and feature: start_dt, period, feature, value[, label]."""
    wide = encode_wide(daily, enc)
    long = wide.unpivot(["start_dt", "period", "label"], enc.names, "feature", "value")
    cols = ["start_dt", "period", "feature", F.col("value").cast(T.DoubleType()).alias("value")]
    if with_label:
        cols.append("label")
    return long.select(*cols)


def complete_rows(enc: FeatureEncoding) -> Column:
    """True when no covariate is null; only such days are fitted or scored linearly."""
    cond = F.lit(True)
    for c in enc.covariates:
        cond = cond & F.col(c).isNotNull()
    return cond
