"""Date windows and time arithmetic.

Report periods are given as dates and compared with timestamp literals, so
the filters reach the Parquet scan. Four window conventions occur:

* half-open ``[start, end + 1 day)``: the whole last day;
* closed ``[start, end + 1 day]``: also the next midnight;
* end at midnight ``[start, end]``: the last day only at 00:00;
* a single day ``[day, day + 1 day)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_lit(day, plus_days: int = 0) -> Column:
    """Midnight of ``day + plus_days`` as a TIMESTAMP_NTZ literal."""
    d = as_date(day) + dt.timedelta(days=plus_days)
    return F.lit(d.isoformat() + " 00:00:00").cast("timestamp_ntz")


def half_open(ts: Column, start, end) -> Column:
    return (ts >= ts_lit(start)) & (ts < ts_lit(end, 1))


def closed(ts: Column, start, end) -> Column:
    return (ts >= ts_lit(start)) & (ts <= ts_lit(end, 1))


def end_at_midnight(ts: Column, start, end) -> Column:
    return (ts >= ts_lit(start)) & (ts <= ts_lit(end))


def before(ts: Column, day, plus_days: int = 0) -> Column:
    return ts < ts_lit(day, plus_days)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours as a double; null while ``end`` is null."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def month_of(ts: Column) -> Column:
    """First day of the month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def day_spine(spark, start, end):
    """One row per day from ``start`` to ``end``, both included; no rows if ``start`` is after ``end``."""
    first, last = as_date(start), as_date(end)
    days = F.sequence(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))
    return spark.range(1).select(F.explode(F.when(F.lit(first <= last), days)).alias("day"))
