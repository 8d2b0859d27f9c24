"""Recovering trips that the monthly runs missed."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from taxilake.functions.time import add_months, pickup_date
from taxilake.operators.cleanse import filter_trip_month
from taxilake.operators.enrich import enrich_trips
from taxilake.plans import layers as L
from taxilake.plans import recovery
from taxilake.schemas import SOURCE_FILE
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.sources.trips import read_landed_trips

FIRST, LAST = dt.date(2025, 5, 1), dt.date(2025, 11, 1)
LOADED = dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def runs_one_by_one(trips):
    """What each monthly run selects from the files landed up to its month."""
    for k in range(7):
        month = add_months(FIRST, k)
        landed = trips.where(F.col(SOURCE_FILE) < f"landing/trips/{month:%Y-%m}/~")
        yield filter_trip_month(landed, month)


def test_each_trip_is_kept_or_missed(spark, odd):
    trips = read_landed_trips(spark, odd)
    kept = sum((counted(run) for run in runs_one_by_one(trips)), Counter())
    assert counted(recovery.kept_trips(trips, FIRST, LAST)) == kept
    missed = counted(recovery.missed_trips(trips, FIRST, LAST))
    inside = counted(trips.where("tpep_pickup_datetime >= '2025-05-01' and tpep_pickup_datetime < '2025-12-01'"))
    assert missed and not missed.keys() & kept.keys() and missed.keys() | {k for k in kept if k in inside} == inside.keys()
    assert all(inside[row] == n for row, n in missed.items())


def test_the_export_is_searched_once(spark, sf0001, monkeypatch):
    root = run_folder(spark, "test-searched-once")
    p = L.Pipeline(Lakehouse(spark, root), f"{root}/export")
    L.backfill_bronze(p, read_landed_trips(spark, sf0001), LOADED)
    zones = spark.createDataFrame([(132, "Queens", "JFK Airport")], "location_id int, borough string, zone string")
    recovery.replay_monthly_runs(p, zones, FIRST, LAST)
    appended = []
    monkeypatch.setattr(recovery, "append_export", lambda _, rows: appended.append(rows))
    n = recovery.recover_missed_trips(p, zones, FIRST, LAST).count()
    (rows,) = appended
    assert rows.count() == n > 0
    assert not [file for file in rows.inputFiles() if ".json" in file]


def test_layers_hold_missed_trips_once_even_after_a_crash(spark, sf0001):
    root = run_folder(spark, "test-recovery")
    p = L.Pipeline(Lakehouse(spark, root), f"{root}/export")
    L.backfill_bronze(p, read_landed_trips(spark, sf0001), LOADED)
    zones = spark.createDataFrame([(132, "Queens", "JFK Airport")], "location_id int, borough string, zone string")
    recovery.replay_monthly_runs(p, zones, FIRST, LAST)
    missed = recovery.missed_trips(p.read(L.BRONZE), FIRST, LAST)
    n, before = missed.count(), p.read(L.CLEANSED).count()
    assert n
    # A run that ended after the enriched layer leaves the export and gold behind.
    cleansed = L.cleanse.cleanse_trips(missed)
    p.lake.append(cleansed, *L.CLEANSED)
    p.lake.append(enrich_trips(cleansed, zones), *L.ENRICHED)
    for _ in range(2):
        assert recovery.recover_missed_trips(p, zones, FIRST, LAST).count() == n
        assert [p.read(layer).count() for layer in (L.CLEANSED, L.ENRICHED)] == [before + n] * 2 and p.export().count() == before + n
        days = p.read(L.ENRICHED).groupBy(pickup_date().alias("pickup_date")).agg(F.count("*"), F.sum("total_amount").cast("decimal(20,2)"))
        assert counted(days) == counted(p.read(L.GOLD).select("pickup_date", "total_trips", F.col("total_revenue").cast("decimal(20,2)")))
    # Files that land later are recovered on their own.
    late = p.read(L.BRONZE).where("tpep_pickup_datetime < '2025-06-01'").limit(3).withColumn(SOURCE_FILE, F.lit("landing/trips/2025-12/late.parquet"))
    late = late.drop("processed_timestamp").withColumn("tpep_pickup_datetime", F.lit("2025-05-09 10:00:00").cast("timestamp_ntz"))
    p.lake.append(L.cleanse.stamp_processed_time(late, LOADED), *L.BRONZE)
    recovery.recover_missed_trips(p, zones, FIRST, LAST)
    assert p.read(L.ENRICHED).count() == p.export().count() == before + n + 3
