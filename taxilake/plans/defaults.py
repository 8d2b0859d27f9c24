"""Default parameters of the standard runs: the backfill window, the processing
month, the zone snapshots used and fixed load and run times (so reruns and checks
see the same values)."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

BACKFILL_START = dt.date(2025, 5, 1)
BACKFILL_END = dt.date(2025, 11, 1)
BACKFILL_SNAPSHOT = dt.date(2025, 5, 1)

PROCESSING_MONTH = dt.date(2025, 11, 1)
UPDATE_SNAPSHOT = dt.date(2025, 11, 1)
CSV_SNAPSHOT = dt.date(2025, 10, 1)
BACKFILL_MONTHS = range(5, 11)
BACKFILL_YEAR = 2025

PURGE_DATE = dt.date(2025, 11, 1)
PICKUP_MONTH = dt.date(2025, 10, 1)
AS_OF_INSTANT = dt.datetime(2025, 2, 1, tzinfo=UTC)

LOAD_TIME = dt.datetime(2026, 1, 15, 6, 0, 0, tzinfo=UTC)
SECOND_LOAD_TIME = dt.datetime(2026, 1, 16, 6, 0, 0, tzinfo=UTC)
RUN_TIME = dt.datetime(2026, 1, 15, 7, 0, 0, tzinfo=UTC)

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
