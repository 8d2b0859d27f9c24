"""Gold from partial sums equals a summary of all trips, whatever happened to bronze."""

import datetime as dt

from taxilake.operators.summary import daily_summary
from taxilake.plans import layers as L
from taxilake.plans import gold, loads
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.sources.tables import read_named_table
from taxilake.sources.trips import read_landed_trips
from tests.compare import assert_same_rows

TIMES = [dt.datetime(2026, 1, k, tzinfo=dt.timezone.utc) for k in (10, 11, 12)]


def test_gold_follows_bronze(spark, odd):
    root = run_folder(spark, "test-gold")
    p = L.Pipeline(Lakehouse(spark, root), f"{root}/export")
    trips, listing = read_landed_trips(spark, odd), read_named_table(spark, odd, "landing_listing")
    right = lambda: assert_same_rows(gold.refresh_gold(p).toPandas(), daily_summary(p.read(L.BRONZE)).toPandas())
    L.backfill_bronze(p, trips.where("source_file < 'landing/trips/2025-08'"), TIMES[0])
    right()
    loads.ingest_new_files(p, trips.where("source_file < 'landing/trips/2025-10'"), listing, TIMES[1])
    right()
    version = gold.PARTS, spark.table("gold.daily_trip_parts").inputFiles()
    right()
    assert version == (gold.PARTS, spark.table("gold.daily_trip_parts").inputFiles())
    # The same number of trips with other fares, published again, and a purge.
    again = listing.selectExpr("path", "timestamp'2026-01-11 12:00:00' as modification_time", "length")
    loads.repair_loads(p, trips.withColumn("fare_amount", trips.fare_amount + 1), again, TIMES[2])
    right()
    L.purge_from_date(p, dt.date(2025, 9, 10))
    right()
