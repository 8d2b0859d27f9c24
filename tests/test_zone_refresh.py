"""Renamed zones reach trips that are already enriched and exported, and touch nothing else."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taxilake.functions.time import year_month
from taxilake.plans import defaults as d
from taxilake.plans import layers as L
from taxilake.plans.jobs import new_pipeline
from taxilake.plans.renaming import LayersDisagree, refresh_zone_names
from taxilake.plans.zones import land_zone_lookup
from taxilake.sources.trips import read_landed_trips
from taxilake.sources.zones import read_snapshots, snapshot_as_dimension_input, zone_snapshot


@pytest.fixture
def filled(spark, sf0001):
    """Every layer and the export, and the lookup that named their zones."""
    p, root = new_pipeline(spark, "zone-refresh-test")
    snapshots = read_snapshots(spark, sf0001)
    csv = land_zone_lookup(snapshots, d.BACKFILL_SNAPSHOT, f"{root}/landing")
    L.run_backfill(p, read_landed_trips(spark, sf0001), csv, d.LOAD_TIME, d.BACKFILL_START, d.BACKFILL_END)
    return p, snapshot_as_dimension_input(zone_snapshot(snapshots, d.BACKFILL_SNAPSHOT))


def layer_files(p):
    return {r.path: r.modificationTime for r in p.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option(
        "recursiveFileLookup", True).load(p.lake.location(*L.ENRICHED)).select("path", "modificationTime").collect()}


def test_only_months_with_renamed_trips_are_rewritten(filled):
    p, lookup = filled
    ends = p.read(L.CLEANSED).select(F.explode(F.array("pu_location_id", "do_location_id")).alias("location_id"), year_month().alias("month"))
    by_zone = ends.join(lookup, "location_id").groupBy("location_id").agg(F.collect_set("month").alias("months")).collect()
    rarest = min(by_zone, key=lambda r: (len(r.months), r.location_id))
    zone, months = rarest.location_id, {f"pickup_month={month}/" for month in rarest.months}
    before, files, total = p.read(L.ENRICHED).count(), layer_files(p), p.export().count()

    renamed = lookup.withColumn("zone", F.when(F.col("location_id") == zone, "Renamed").otherwise(F.col("zone")))
    changed = refresh_zone_names(p, renamed).collect()
    assert changed and all("Renamed" in (r.pu_zone, r.do_zone) for r in changed)
    assert p.read(L.ENRICHED).count() == before and p.export().count() == total
    for trips in (p.read(L.ENRICHED), p.export()):
        assert trips.where("pu_zone = 'Renamed' or do_zone = 'Renamed'").count() == len(changed)
    now = layer_files(p)
    assert {path for path in files if now.get(path) != files[path]} == {path for path in files if any(m in path for m in months)} != set(files)
    assert refresh_zone_names(p, renamed).count() == 0


def test_zones_missing_from_the_lookup_keep_their_names(filled):
    p, lookup = filled
    assert refresh_zone_names(p, lookup.where("location_id > 100")).count() == 0
    assert refresh_zone_names(p, lookup).count() == 0


def test_repeated_ids_change_nothing(filled):
    p, lookup = filled
    renamed = lookup.withColumn("zone", F.lit("Renamed"))
    assert refresh_zone_names(p, renamed.union(renamed.limit(1))).count() == 0
    assert p.read(L.ENRICHED).where("pu_zone = 'Renamed'").count() == 0


def test_layers_with_other_trips_stop_the_refresh(filled):
    p, lookup = filled
    p.lake.purge_from(*L.ENRICHED, dt.date(2025, 9, 1))
    with pytest.raises(LayersDisagree, match="2025-09"):
        refresh_zone_names(p, lookup.withColumn("zone", F.lit("Renamed")))
    assert p.read(L.ENRICHED).where("pu_zone = 'Renamed'").count() == 0
