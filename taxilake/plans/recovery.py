"""Trips that no monthly run picked up, and the job that adds them to the later layers.

The run of a month M sees the files landed for months up to M, and keeps trips with a pickup on or after M's
first day and a drop-off before the next month's. So the runs that kept a trip are those from the later of
its file month and drop-off month to its pickup month. There is none if the trip landed late, crossed the
end of a month or has no drop-off.

The same rule tells recovered trips from others in every layer. A load whose missed trips are in a layer
was recovered there before, so the job needs no record of its own: run again, or after a crash, it adds
only what is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.time import month_start, next_month, ntz, pickup_date, year_month
from taxilake.operators import cleanse, enrich, summary
from taxilake.plans.layers import BRONZE, CLEANSED, ENRICHED, GOLD, Pipeline, append_export, export_full, staged
from taxilake.schemas import DROPOFF, PICKUP, PROCESSED, SOURCE_FILE

LOAD = [SOURCE_FILE, PROCESSED]


def runs_that_kept(first: dt.date, last: dt.date) -> tuple[Column, Column]:
    """The earliest and the latest monthly run from ``first`` to ``last`` that kept a trip, as ``yyyy-MM``.

    No run did if the earliest is later than the latest or either is NULL.
    """
    file_month = F.regexp_extract(SOURCE_FILE, r"(\d{4}-\d{2})/[^/]+$", 1)
    known = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    earliest = F.greatest(file_month, year_month(DROPOFF), F.lit(f"{month_start(first):%Y-%m}"))
    return F.when(known, earliest), F.when(known, F.least(year_month(PICKUP), F.lit(f"{month_start(last):%Y-%m}")))


def missed_trips(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows with a pickup in the months from ``first`` to ``last`` that none of their monthly runs kept."""
    earliest, latest = runs_that_kept(first, last)
    months = (F.col(PICKUP) >= ntz(month_start(first))) & (F.col(PICKUP) < ntz(next_month(month_start(last))))
    return trips.where(months & ~F.coalesce(earliest <= latest, F.lit(False)))


def kept_trips(trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What the monthly runs from ``first`` to ``last`` kept, in one pass: each trip once for every run that did."""
    earliest, latest = runs_that_kept(first, last)
    day = lambda month: F.to_date(F.concat(month, F.lit("-01")))
    runs = F.when(earliest <= latest, F.sequence(day(earliest), day(latest), F.expr("INTERVAL 1 MONTH")))
    return trips.select("*", F.explode(runs).alias("_run")).drop("_run")


def replay_monthly_runs(p: Pipeline, zones: DataFrame, first: dt.date, last: dt.date) -> None:
    """Fill the layers after bronze with what the monthly runs from ``first`` to ``last`` would have left, each in one write."""
    p.lake.overwrite(cleanse.cleanse_trips(kept_trips(p.read(BRONZE), first, last)), *CLEANSED)
    p.lake.overwrite(enrich.enrich_trips(p.read(CLEANSED), zones), *ENRICHED)
    p.lake.overwrite(summary.daily_summary(p.read(ENRICHED)), *GOLD, month_of="pickup_date")
    export_full(p)


def _not_yet(rows: DataFrame, there: DataFrame) -> DataFrame:
    """``rows`` of loads of which ``there`` has none. A load's rows are added in one write, so all or none are there."""
    return rows.join(there.select(*LOAD).distinct(), LOAD, "left_anti").select(*rows.columns)


def recover_missed_trips(p: Pipeline, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Add trips that the monthly runs from ``first`` to ``last`` missed to cleansed, enriched and the export, and
    bring the gold days they touch up to date.

    ``zones`` (location_id, borough, zone) has one row per zone. Returns the missed rows of bronze with
    ``missed_month``, the month of their pickup.
    """
    since, until = month_start(first), month_start(last)
    missed = lambda layer: missed_trips(p.read(layer, since, until), first, last)
    p.lake.append(cleanse.cleanse_trips(_not_yet(missed(BRONZE), missed(CLEANSED))), *CLEANSED)
    p.lake.append(enrich.enrich_trips(_not_yet(missed(CLEANSED), missed(ENRICHED)), zones), *ENRICHED)
    exported = p.export().where(F.col("year_month").between(f"{since:%Y-%m}", f"{until:%Y-%m}"))
    # Finding what the export lacks reads all of its files, so the few trips found are stored before they are used.
    append_export(p, staged(p, _not_yet(missed(ENRICHED), missed_trips(exported, first, last)), "recovered"))
    update_gold_days(p, missed(ENRICHED).select(pickup_date(PICKUP).alias("pickup_date")).distinct(), since, until)
    return missed(BRONZE).withColumn("missed_month", year_month(PICKUP))


def update_gold_days(p: Pipeline, days: DataFrame, since: dt.date, until: dt.date) -> None:
    """Summarise those of ``days`` anew whose number of trips in gold is not that of the enriched layer."""
    enriched = p.read(ENRICHED, since, until).withColumn("pickup_date", pickup_date(PICKUP))
    gold = p.read(GOLD, since, until)
    counted = enriched.join(days, "pickup_date", "left_semi").groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    in_gold = gold.groupBy("pickup_date").agg(F.sum("total_trips").alias("total_trips"))
    stale = counted.join(in_gold, "pickup_date", "left").where(~F.col("trips").eqNullSafe(F.col("total_trips"))).select("pickup_date")
    months = [r[0] for r in stale.select(year_month("pickup_date")).distinct().collect()]
    if not months:
        return
    fresh = summary.daily_summary(enriched.join(stale, "pickup_date", "left_semi").drop("pickup_date")).toDF(*gold.columns)
    others = gold.where(year_month("pickup_date").isin(months)).join(stale, "pickup_date", "left_anti").select(*gold.columns)
    p.lake.replace_months(others.unionByName(fresh), *GOLD, month_of="pickup_date")
