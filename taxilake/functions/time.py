"""Time expressions over trip times (no zone) and audit times (instants)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilake.schemas import PICKUP

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _text(value: str | dt.date | dt.datetime) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ntz(value: str | dt.date | dt.datetime) -> Column:
    """A wall-clock timestamp literal without zone, so comparisons with trip times
    need no cast of the column and reach the parquet scan as pushed filters."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def to_date_value(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_start(value: str | dt.date | dt.datetime) -> dt.date:
    """First day of the month holding ``value``."""
    return to_date_value(value).replace(day=1)


def next_month(value: dt.date) -> dt.date:
    first = value.replace(day=1)
    return (first.replace(year=first.year + 1, month=1) if first.month == 12
            else first.replace(month=first.month + 1))


def add_months(value: dt.date, months: int) -> dt.date:
    index = value.year * 12 + value.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def trip_minutes(start: str | Column = PICKUP, end: str | Column = "tpep_dropoff_datetime") -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero; negative when
    the end is earlier, NULL when either is NULL."""
    start_col = F.col(start) if isinstance(start, str) else start
    end_col = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MINUTE", start_col, end_col)


def year_month(ts: str | Column = PICKUP) -> Column:
    """The ``yyyy-MM`` period of a timestamp or date."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def pickup_date(ts: str | Column = PICKUP) -> Column:
    """Calendar date of a trip time."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def hour_start(ts: str | Column = PICKUP) -> Column:
    """A wall-clock time truncated to its hour, still without zone (``date_trunc``
    would return a zoned timestamp)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a wall-clock time, independent of the
    session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col.cast("timestamp_ntz"))


def instant_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of an instant, i.e. of its UTC wall-clock time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col)
