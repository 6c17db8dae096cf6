"""Date and calendar expressions.

Start dates are business days in New York while page-view and snapshot
partitions are UTC days. These helpers never depend on the session time zone:
an instant is first turned into its UTC wall clock and then converted with
both zones named explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: str, dtype: T.DataType) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz``.

    ``timestamp_ntz`` inputs already hold UTC wall clocks and pass through.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(ts)
    return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{ts}`), {_EPOCH_NTZ})")


def local_wall_clock(ts: str, dtype: T.DataType, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts, dtype))


def local_date(ts: str, dtype: T.DataType, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_wall_clock(ts, dtype, tz))


def utc_date(ts: str, dtype: T.DataType) -> Column:
    return F.to_date(utc_wall_clock(ts, dtype))


def instant_lower_bound(local_day: dt.date, dtype: T.DataType) -> Column:
    """A literal no later than the first instant of ``local_day`` in any zone.

    Used only to let parquet skip row groups; the exact local-date test is
    applied afterwards. A day of slack covers every UTC offset.
    """
    start = dt.datetime.combine(local_day - dt.timedelta(days=1), dt.time())
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(start).cast("timestamp_ntz")
    return F.lit(start.replace(tzinfo=dt.timezone.utc))


def instant_upper_bound(local_day: dt.date, dtype: T.DataType) -> Column:
    """A literal later than the last instant of ``local_day`` in any zone."""
    end = dt.datetime.combine(local_day + dt.timedelta(days=2), dt.time())
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(end).cast("timestamp_ntz")
    return F.lit(end.replace(tzinfo=dt.timezone.utc))


def calendar_year(d: Column) -> Column:
    return F.year(d)


def sunday_week(d: Column) -> Column:
    """Week of year counted from Sundays: days before the first Sunday are 0, up to 53."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def day_of_week(d: Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(d)


def week_start(d: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def tenure_week(days: Column) -> Column:
    """``ceil(days / 7)`` with 0 read as 1; NULL stays NULL.

    Tenure weeks are therefore uneven: days 0-7, 8-14, 15-21 and 22-27.
    """
    w = F.ceil(days / F.lit(7.0)).cast("int")
    return F.when(w == 0, F.lit(1)).otherwise(w)


def period_of(d: Column, spec) -> Column:
    """Modelling period of a start date: train, validation or score."""
    return (
        F.when(d <= F.lit(spec.train_end), F.lit("train"))
        .when(d <= F.lit(spec.validation_end), F.lit("validation"))
        .otherwise(F.lit("score"))
    )
