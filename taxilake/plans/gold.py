"""Gold kept up to date from partial sums, without reading old trips again.

A small table holds counts, sums and extremes for each day, landed file and load. They can be added up, so a day's
summary comes from its few parts. The record of loads tells which loads bronze has gained, lost or
changed since; only the data files with these are read, and only the days they touch are replaced in gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.time import pickup_date, year_month
from taxilake.plans.layers import BRONZE, GOLD, Pipeline, staged
from taxilake.plans.loads import LOAD, recorded_loads, recorded_rows
from taxilake.schemas import GOLD_COLUMNS_MONTHLY, PICKUP
from taxilake.sinks.layers import NULL_FOLDER

PARTS = ("gold", "daily_trip_parts")
MEANS = {"passenger_count": "avg_passengers_per_trip", "trip_distance": "avg_distance_per_trip", "fare_amount": "avg_fare_per_trip"}


def daily_parts(trips: DataFrame) -> DataFrame:
    """What each load adds to each pickup date, in a form that can be added up."""
    return trips.groupBy(*LOAD, pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *(F.sum(c).cast("double").alias(f"{c}_sum") for c in MEANS),
        *(F.count(c).alias(f"{c}_n") for c in MEANS),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
        F.sum("total_amount").alias("total_revenue"),
    )


def summary_of_parts(parts: DataFrame) -> DataFrame:
    """The daily summary that all trips behind ``parts`` would give."""
    days = parts.groupBy("pickup_date").agg(
        F.sum("total_trips").alias("total_trips"),
        *((F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_n"), F.lit(0))).alias(name) for c, name in MEANS.items()),
        F.max("max_fare").alias("max_fare"),
        F.min("min_fare").alias("min_fare"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return days.select(*GOLD_COLUMNS_MONTHLY)


def refresh_gold(p: Pipeline) -> DataFrame:
    """Make gold the daily summary of all trips in bronze. The first run reads all of them, later ones only new loads.

    The parts are switched to their new version last, so a run that was cut off is repeated with the same result.
    """
    parts = p.read(PARTS) if p.lake.holds(*PARTS) else daily_parts(p.read(BRONZE).limit(0))
    there = parts.groupBy(*LOAD).agg(F.sum("total_trips").alias("counted"))
    nothing = F.lit(0)
    changed = recorded_loads(p).join(there, LOAD, "full").where(F.coalesce("rows", nothing) != F.coalesce("counted", nothing)).select(*LOAD)
    changed = staged(p, changed, "changed-loads")
    if changed.isEmpty():
        return p.read(GOLD)
    files = [r.data_file for r in recorded_rows(p).join(changed, LOAD, "left_semi").select("data_file").distinct().collect()]
    trips = p.read(BRONZE).where(F.col("_metadata.file_path").isin(files)).join(changed, LOAD, "left_semi")
    fresh = staged(p, daily_parts(trips), "fresh-parts")
    outdated = parts.join(changed, LOAD, "left_semi")
    now = staged(p, parts.join(changed, LOAD, "left_anti").select(*fresh.columns).unionByName(fresh), "all-parts")

    days = fresh.select("pickup_date").union(outdated.select("pickup_date")).distinct().withColumnRenamed("pickup_date", "_day")
    on_day = F.col("pickup_date").eqNullSafe(F.col("_day"))
    renewed = summary_of_parts(now.join(days, on_day, "left_semi"))
    if p.lake.exists(*GOLD):
        months = [r[0] for r in days.select(F.coalesce(year_month("_day"), F.lit(NULL_FOLDER))).distinct().collect()]
        others = p.lake.read_months(*GOLD, months).join(days, on_day, "left_anti")
        p.lake.rewrite_months(others.unionByName(renewed.toDF(*others.columns)), *GOLD, months, month_of="pickup_date")
    else:
        p.lake.overwrite(renewed, *GOLD, month_of="pickup_date")
    p.lake.replace_table(now, *PARTS)
    return p.read(GOLD)
