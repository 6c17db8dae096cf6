"""Contiguous, unshuffled cross-validation folds over fit days in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def contiguous_folds(days: DataFrame, ks: tuple[int, ...] = (5, 10), order: str = "start_dt") -> DataFrame:
    """Add ``fold<k>`` columns: 0-based fold numbers of ``k`` consecutive blocks.

    The first ``n mod k`` folds hold one extra day, as in unshuffled k-fold.
    The ordering window spans the fit days, one row per calendar day, so its
    size is bounded by the calendar and not by the data volume.
    """
    w = Window.orderBy(order)
    return days.select(
        "*", *[(F.ntile(k).over(w) - 1).cast("int").alias(f"fold{k}") for k in ks]
    )
