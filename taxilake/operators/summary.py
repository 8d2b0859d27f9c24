"""Gold: the daily trip summary.

One grouping on the pickup date; Spark aggregates each partition before the shuffle,
so the shuffle carries one row per date and task, however skewed the days are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.exact import (
    exact_count_mean,
    exact_max,
    exact_mean,
    exact_min,
    exact_sum,
)
from taxilake.functions.time import pickup_date
from taxilake.schemas import GOLD_COLUMNS_BACKFILL, GOLD_COLUMNS_MONTHLY, PICKUP


def daily_summary(trips: DataFrame, date_source: str = PICKUP) -> DataFrame:
    """Per pickup date: trips, unrounded means of passengers, distance and fare over
    non-NULL values, fare extremes and revenue. NULL measures are skipped but their
    rows counted; NULL pickups form one NULL date."""
    names = GOLD_COLUMNS_MONTHLY
    return trips.groupBy(pickup_date(date_source).alias(names[0])).agg(
        F.count(F.lit(1)).alias(names[1]),
        F.avg("passenger_count").alias(names[2]),
        F.avg("trip_distance").alias(names[3]),
        F.avg("fare_amount").alias(names[4]),
        F.max("fare_amount").alias(names[5]),
        F.min("fare_amount").alias(names[6]),
        F.sum("total_amount").alias(names[7]),
    )


def daily_summary_rounded(trips: DataFrame, date_source: str = PICKUP) -> DataFrame:
    """The backfill's gold: means of passengers and distance to one place, money to
    two, halves away from zero, computed exactly in whole cents (inputs carry at most
    two decimals)."""
    names = GOLD_COLUMNS_BACKFILL
    return trips.groupBy(pickup_date(date_source).alias(names[0])).agg(
        F.count(F.lit(1)).alias(names[1]),
        exact_count_mean("passenger_count", 1).alias(names[2]),
        exact_mean("trip_distance", 1).alias(names[3]),
        exact_mean("fare_amount", 2).alias(names[4]),
        exact_max("fare_amount").alias(names[5]),
        exact_min("fare_amount").alias(names[6]),
        exact_sum("total_amount").alias(names[7]),
    )
