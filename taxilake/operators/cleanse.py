"""Bronze and silver row operators: load stamp, date windows and code decoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.codes import BACKFILL, MONTHLY, LabelSet
from taxilake.functions.decode import decode_trip_codes
from taxilake.functions.time import month_start, next_month, ntz
from taxilake.schemas import DROPOFF, PICKUP, PROCESSED

BACKFILL_START = dt.date(2025, 5, 1)
BACKFILL_END = dt.date(2025, 11, 1)


def load_time_literal(load_time: dt.datetime | None) -> Column:
    """The load time as an instant; the current time when none is given."""
    if load_time is None:
        return F.current_timestamp()
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    return F.lit(load_time).cast("timestamp")


def stamp_processed_time(rows: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Append ``processed_timestamp``, one value for the whole load."""
    return rows.withColumn(PROCESSED, load_time_literal(load_time))


def filter_trip_range(trips: DataFrame, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Keep ``pickup >= start AND dropoff < end``; a NULL time drops the row."""
    return trips.where((F.col(PICKUP) >= ntz(start)) & (F.col(DROPOFF) < ntz(end)))


def audit_out_of_range(trips: DataFrame, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Rows with ``pickup < start OR dropoff >= end`` under three-valued logic.

    Not the complement of ``filter_trip_range``: a row with NULL times can be in
    neither set.
    """
    return trips.where((F.col(PICKUP) < ntz(start)) | (F.col(DROPOFF) >= ntz(end)))


def filter_trip_month(trips: DataFrame, month) -> DataFrame:
    """The monthly run's selection: pickup date on or after the month's first day and
    drop-off date before the next month's. A trip crossing the month end is in no
    month; a NULL time drops the row."""
    first = month_start(month)
    following = next_month(first)
    return trips.where(
        (F.col(PICKUP) >= ntz(first)) & (F.col(DROPOFF) < ntz(following))
    )


def filter_pickup_month(trips: DataFrame, month) -> DataFrame:
    """Trips whose pickup lies in the month, whatever the drop-off: months then
    partition every trip with a pickup."""
    first = month_start(month)
    return trips.where((F.col(PICKUP) >= ntz(first)) & (F.col(PICKUP) < ntz(next_month(first))))


def filter_pickup_from(trips: DataFrame, day) -> DataFrame:
    """Trips with a pickup on or after ``day``."""
    return trips.where(F.col(PICKUP) >= ntz(day))


def cleanse_trips(trips: DataFrame, labels: LabelSet = MONTHLY) -> DataFrame:
    """Decode codes and rename ids; no row is removed, NULLs and negative money stay."""
    return decode_trip_codes(trips, labels)


def cleanse_backfill(trips: DataFrame, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Backfill silver: the date window, then the backfill labels."""
    return decode_trip_codes(filter_trip_range(trips, start, end), BACKFILL)


def cleanse_month(trips: DataFrame, month, labels: LabelSet = MONTHLY) -> DataFrame:
    """Monthly silver: the month's trips, then the monthly labels."""
    return decode_trip_codes(filter_trip_month(trips, month), labels)
