"""Hand-built cohort covering window edges, uneven weeks, time zones, nulls and repeats.

All rows are made up for the test. subscriber_id equals user_id; days count
from the New York start date.
"""

import datetime as dt

import pytest

from cohortcast.plans import cohort_jobs

D0 = dt.date(2022, 3, 1)
DEFAULT = dt.datetime(2022, 3, 1, 17, 0, 0)


def _day(n, base=D0):
    return base + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    subs, plans, views, snaps = [], [], [], []

    def member(uid, start, ent, platform, billing, view_days, snap, snap_days=(28,), base=D0):
        subs.append((uid, uid, ent, start, None))
        for b in billing:
            plans.append((uid, platform, b))
        for v in view_days:
            p, w = (v, v) if isinstance(v, int) else v
            views.append((str(uid), _day(p, base), _day(w, base)))
        for sd in snap_days:
            snaps.append((uid, _day(sd, base), *snap))

    member(1, DEFAULT, "ck", "iOS", ["monthly"], [0, 8, 15, 22], (1, 0, 1))
    member(2, DEFAULT, "ada", "iOS", ["annual"], [0, 7, 14, 21], (0, 2, 0))
    member(3, DEFAULT, "ck", "iOS", ["monthly"], [], (1, 1, 1))
    member(4, DEFAULT, "ck", "iOS", [None], [-1, 1, 8, 15, 28], (None, None, None))
    member(5, DEFAULT, "ck", "web", ["monthly"], [0, 8, 15, 22], (1, 1, 1))
    member(6, DEFAULT, "other", "iOS", ["monthly"], [0, 8, 15, 22], (1, 1, 1))
    member(7, DEFAULT, "ck", "iOS", ["monthly"], [0, 8, 15, 22], (1, 1, 1), snap_days=(27, 29))
    feb28 = dt.date(2022, 2, 28)
    member(8, dt.datetime(2022, 3, 1, 4, 59, 59), "ck", "iOS", ["monthly", "monthly"],
           [0, 0, 8, 15, 27], (3, 0, 0), base=feb28)
    member(9, DEFAULT, "ck", "iOS", ["monthly"], [0, 8, 15, 22, (27, 29)], (1, 1, 1))
    apr14 = dt.date(2022, 4, 14)
    member(10, dt.datetime(2022, 4, 14, 4, 0, 0), "ada", "iOS", ["monthly"], [3], (0, 0, 1), base=apr14)
    member(11, dt.datetime(2022, 4, 14, 4, 0, 0), "ck", "iOS", ["monthly", "annual"],
           [0, 8, 15, 22], (1, 0, 0), base=apr14)

    utc = dt.timezone.utc
    spark.createDataFrame(
        [(a, b, c, d.replace(tzinfo=utc), e) for a, b, c, d, e in subs],
        "subscriber_id long, user_id long, entitlement string, start_ts timestamp, offer_code string",
    ).write.parquet(f"{root}/subscriptions.parquet")
    spark.createDataFrame(plans, "subscriber_id long, platform string, billing_frequency string").write.parquet(
        f"{root}/plans.parquet")
    spark.createDataFrame(views, "user_id string, partition_dt date, view_dt date").write.parquet(
        f"{root}/page_views.parquet")
    spark.createDataFrame(
        snaps, "user_id long, partition_dt date, save long, erp long, crossplatform int"
    ).write.parquet(f"{root}/snapshots.parquet")
    return root


def test_daily_features_by_hand(spark, edge_dir):
    rows = {r["start_dt"]: r for r in cohort_jobs.build_daily_features(spark, edge_dir).collect()}
    assert sorted(rows) == [dt.date(2022, 2, 28), dt.date(2022, 3, 1), dt.date(2022, 4, 14)]
    expected = {
        dt.date(2022, 2, 28): (2022, 9, 2, 1, 0, 0, 1, 1, 1, "train"),
        dt.date(2022, 3, 1): (2022, 9, 3, 1 / 2, 1 / 2, 2 / 3, 3 / 4, 1 / 2, 1 / 4, "validation"),
        dt.date(2022, 4, 14): (2022, 15, 5, 2 / 3, 0, 1 / 3, 2 / 3, 2 / 3, 2 / 3, "score"),
    }
    cols = ["yr", "wk_of_yr", "day_of_wk", "pct_save_in_mo1", "pct_erp_in_mo1",
            "pct_crossplatform_in_mo1", "pct_ck_start", "pct_monthly_start", "pct_wau", "period"]
    for d, want in expected.items():
        got = tuple(rows[d][c] for c in cols)
        assert got[:3] == want[:3] and got[-1] == want[-1]
        assert got[3:-1] == pytest.approx(want[3:-1])


def test_uneven_weeks_and_fifth_week(spark, edge_dir):
    weeks = {r["user_id"]: r for r in cohort_jobs.member_week_flags(spark, edge_dir).collect()}
    assert weeks[2]["active_weeks"] == 3  # days 0 and 7 share week 1
    assert weeks[9]["active_weeks"] == 5 and weeks[9]["other_weeks"] == 1
    assert 3 not in weeks  # no visit, no member


def test_day28_snapshot_is_exact(spark, edge_dir):
    users = {r["user_id"] for r in cohort_jobs.member_activation(spark, edge_dir).collect()}
    assert 7 not in users and 1 in users


def test_local_dates(spark, edge_dir):
    rows = {r["subscriber_id"]: r for r in cohort_jobs.subscription_local_dates(spark, edge_dir).collect()}
    assert rows[8]["start_dt"] == dt.date(2022, 2, 28) and rows[8]["utc_dt"] == dt.date(2022, 3, 1)
    assert rows[10]["start_dt"] == dt.date(2022, 4, 14)
