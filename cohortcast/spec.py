"""Study parameters: who is in a cohort, which days it covers and how periods split."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CohortSpec:
    """Everything the activation study fixes by definition.

    The defaults are the study's own values: New York business days, the two
    studied products on iOS, a 28-day window split into four uneven tenure
    weeks, a snapshot exactly 28 days after the start, and three periods.
    """

    time_zone: str = "America/New_York"
    # Entitlements of the two studied products, compared exactly.
    entitlements: tuple[str, ...] = ("ck", "ada")
    # Store platform of the studied plans, compared exactly.
    platform: str = "iOS"
    # Entitlement counted by pct_ck_start and billing counted by pct_monthly_start.
    ck_entitlement: str = "ck"
    monthly_billing: str = "monthly"
    # Page views count when they arrive 0 to 27 days after the start date.
    window_first_day: int = 0
    window_last_day: int = 27
    # A member is activated when active in exactly this many distinct tenure weeks.
    required_weeks: int = 4
    # The behaviour snapshot is taken exactly this many days after the start date.
    snapshot_offset: int = 28
    # Modelling periods, inclusive; the scoring period is open-ended.
    train_start: dt.date = dt.date(2020, 3, 16)
    train_end: dt.date = dt.date(2022, 2, 28)
    validation_start: dt.date = dt.date(2022, 3, 1)
    validation_end: dt.date = dt.date(2022, 4, 13)
    score_start: dt.date = dt.date(2022, 4, 14)
    # Lowest page-view arrival day each period's feature read looks at. The
    # window starts at the start date, so these floors never change a result.
    train_view_floor: dt.date = dt.date(2020, 1, 1)
    other_view_floor: dt.date = dt.date(2019, 1, 1)

    def period_bounds(self, period: str) -> tuple[dt.date, dt.date | None]:
        """Inclusive start-date bounds of a period; ``None`` means open-ended."""
        if period == "train":
            return self.train_start, self.train_end
        if period == "validation":
            return self.validation_start, self.validation_end
        if period == "score":
            return self.score_start, None
        if period == "all":
            return self.train_start, None
        raise ValueError(f"unknown period {period!r}")

    def view_floor(self, period: str) -> dt.date:
        return self.train_view_floor if period == "train" else self.other_view_floor


DEFAULT_SPEC = CohortSpec()

PERIODS = ("train", "validation", "score")
