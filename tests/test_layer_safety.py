"""Writes to layer tables that already hold rows, and results that must not depend on
row order, file splits or NULL keys."""

import datetime as dt

import pytest

from taxilake.operators import reports
from taxilake.operators.cleanse import cleanse_backfill
from taxilake.operators.sample import stratified_sample
from taxilake.operators.summary import daily_summary_rounded
from taxilake.plans import layers as L
from taxilake.plans import loads
from taxilake.schemas import LANDED_TRIP_SCHEMA
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.streaming.jobs import read_upserted, upsert_by_key
from tests.test_edge_cases import T0, T1, _plan, seeded, trip, ts


def trips_of(spark, month: int, n: int):
    rows = [trip(ts(f"2025-{month:02d}-{d + 1:02d} 08:00:00"), ts(f"2025-{month:02d}-{d + 1:02d} 08:30:00")) for d in range(n)]
    return spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)


@pytest.mark.parametrize("spell", [lambda p: p, lambda p: p.replace("/taxilake-runs/", "//taxilake-runs/"), lambda p: "file:" + p.removeprefix("file:")])
def test_writes_keep_earlier_rows_however_the_root_is_spelled(spark, spell):
    root = spell(run_folder(spark, "test-append"))
    lake = Lakehouse(spark, root)
    lake.overwrite(trips_of(spark, 5, 9), *L.BRONZE)
    lake.append(trips_of(spark, 6, 3), *L.BRONZE)
    assert lake.read(*L.BRONZE).count() == 12
    lake.replace_month(trips_of(spark, 6, 2), *L.BRONZE, dt.date(2025, 6, 1))
    assert lake.read(*L.BRONZE).count() == 11
    lake.purge_from(*L.BRONZE, dt.date(2025, 6, 1))
    assert lake.read(*L.BRONZE).count() == 9


def test_append_after_the_name_was_taken_by_another_lakehouse(spark):
    first, second = (Lakehouse(spark, run_folder(spark, "test-two-lakes")) for _ in range(2))
    first.overwrite(trips_of(spark, 5, 4), *L.BRONZE)
    second.overwrite(trips_of(spark, 5, 1), *L.BRONZE)
    first.append(trips_of(spark, 5, 2), *L.BRONZE)
    assert first.read(*L.BRONZE).count() == 6


def test_month_reads_open_that_month_only(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-prune"))
    lake.overwrite(trips_of(spark, 5, 4).unionByName(trips_of(spark, 6, 4)), *L.BRONZE)
    june = lake.read(*L.BRONZE, since=dt.date(2025, 6, 1))
    assert june.count() == 4
    assert "PartitionFilters: [isnotnull(pickup_month" in _plan(june)


def test_files_loaded_by_another_job_are_not_ingested_again(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-known-files"))
    p = L.Pipeline(lake, lake.root + "/export")
    rows = trips_of(spark, 6, 3)
    name = rows.first().source_file
    L.backfill_bronze(p, rows, T0)
    listing = spark.createDataFrame([(name, 10)], "path string, length bigint")
    assert not loads.ingest_new_files(p, rows, listing, T1)[1]
    L.purge_from_date(p, dt.date(2025, 6, 1))
    assert loads.ingest_new_files(p, rows, listing, T1)[1]
    assert p.read(L.BRONZE).count() == 3


def test_reload_after_a_mid_month_purge_restores_every_layer(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-reload"))
    p = L.Pipeline(lake, lake.root + "/export")
    rows = [
        trip(ts(f"2025-{m:02d}-{d:02d} 08:00:00"), ts(f"2025-{m:02d}-{d:02d} 08:30:00"), VendorID=1, RatecodeID=5, PULocationID=d,
             DOLocationID=1, passenger_count=1, trip_distance=x, fare_amount=9.0, total_amount=9.5)
        for m in (9, 10) for d in (3, 14, 15, 20) for x in (1.857, 2.25)
    ]
    rows.append(trip(ts("2025-10-31 23:50:00"), ts("2025-11-01 00:10:00"), VendorID=1, RatecodeID=5))
    landed = spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)
    L.backfill_bronze(p, landed, T0)
    L.seed_dimension_from(p, seeded(spark))
    L.backfill_cleansed(p)
    L.backfill_enriched(p)
    L.backfill_gold(p)
    L.export_full(p)

    def state():
        tables = [*(p.read(layer) for layer in (L.BRONZE, L.CLEANSED, L.ENRICHED, L.GOLD)), p.export()]
        return [sorted(map(str, t.drop("processed_timestamp").collect())) for t in tables]

    before = state()
    L.purge_from_date(p, dt.date(2025, 10, 15))
    L.rebuild_months_from(p, dt.date(2025, 10, 15), T1, landed, cleanse_backfill, daily_summary_rounded)
    assert state() == before


def test_upsert_replaces_rows_with_null_keys(spark):
    path = run_folder(spark, "test-upsert")
    upsert = upsert_by_key(path, ["zone", "at"], "at")
    kind = "zone int, at timestamp_ntz, trips long"
    hour = dt.datetime(2025, 6, 1, 8)
    upsert(spark.createDataFrame([(None, hour, 1), (7, hour, 1)], kind), 0)
    upsert(spark.createDataFrame([(None, hour, 5)], kind), 1)
    assert sorted((r.zone or 0, r.trips) for r in read_upserted(spark, path).collect()) == [(0, 5), (7, 1)]


def test_equal_revenue_shares_a_rank(spark):
    trips = spark.createDataFrame([(1, 0.1), (1, 0.2), (2, 0.3)], "PULocationID int, total_amount double")
    zones = spark.createDataFrame([("Q", 1, "a"), ("Q", 2, "b")], "borough string, location_id int, zone string")
    assert {r.revenue_rank for r in reports.zone_revenue_rank_by_borough(trips, zones).collect()} == {1}


def test_sample_does_not_depend_on_how_the_input_is_split(spark):
    rows = spark.range(20_000).selectExpr("id", "id % 7 as part")
    one, many = (stratified_sample(rows.repartition(n), 0.01, 3) for n in (1, 13))
    kept = {r.id for r in one.collect()}
    assert kept == {r.id for r in many.collect()}
    assert 120 < len(kept) < 280
