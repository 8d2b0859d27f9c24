"""Zone dimension jobs: seeding from a landed lookup CSV, type-2 updates, as-of
views, integrity checks and the snapshot change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators import dimension as dim
from taxilake.operators.quality import zone_change_log, zone_dimension_integrity
from taxilake.plans import defaults as d
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.sources.zones import (
    read_snapshots,
    read_zone_csv,
    read_zone_history,
    snapshot_as_dimension_input,
    write_zone_csv,
    zone_snapshot,
)

DIMENSION = ("silver", "taxi_zone_lookup")

# Corrections applied before the standard update: the airport zone's borough
# spelled in capitals, and one new zone.
DEFAULT_OVERRIDES = {1: {"borough": "NEWARK AIRPORT"}}
DEFAULT_ADDED_ROWS = [(999, "New Borough", "New Zone", "New Service Zone")]


# ---------------------------------------------------------------- jobs


def land_zone_lookup(snapshots: DataFrame, snapshot_date, landing_root: str) -> str:
    """Land one snapshot as the lookup CSV of the landing area; returns its folder."""
    folder = f"{landing_root}/lookup/taxi_zone_lookup_{snapshot_date}"
    write_zone_csv(zone_snapshot(snapshots, snapshot_date), folder)
    return folder


def load_zone_dimension(lake: Lakehouse, csv_folder: str, load_time: dt.datetime | None) -> DataFrame:
    """Seed the dimension from a lookup CSV: one open version per line, the CSV read
    with its header, the table replaced in one write."""
    snapshot = snapshot_as_dimension_input(read_zone_csv(lake.spark, csv_folder, infer=True))
    lake.replace_table(dim.seed_versions(snapshot, load_time), *DIMENSION)
    return lake.read(*DIMENSION)


def update_zone_dimension(lake: Lakehouse, csv_folder: str, run_time: dt.datetime | None,
                          null_safe: bool = False) -> DataFrame:
    """Apply a landed lookup CSV to the dimension as a type-2 update, written once.
    A snapshot with a NULL or repeated id is rejected and the dimension kept."""
    snapshot = snapshot_as_dimension_input(read_zone_csv(lake.spark, csv_folder, infer=True))
    current = lake.read(*DIMENSION)
    try:
        updated = dim.apply_snapshot(current, snapshot, run_time, null_safe=null_safe)
    except dim.SnapshotRejected:
        return current
    lake.replace_table(updated, *DIMENSION)
    return lake.read(*DIMENSION)


def _lake_with_history(spark: SparkSession, folder: str, name: str) -> tuple[Lakehouse, str]:
    root = run_folder(spark, name)
    lake = Lakehouse(spark, root)
    lake.replace_table(read_zone_history(spark, folder), *DIMENSION)
    return lake, root


# ---------------------------------------------------------------- queries


def zone_dimension_initial_load_query(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "zone-initial-load")
    csv_folder = land_zone_lookup(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT, f"{root}/landing")
    return load_zone_dimension(Lakehouse(spark, root), csv_folder, d.LOAD_TIME)


def zone_dimension_update_query(spark: SparkSession, folder: str) -> DataFrame:
    lake, root = _lake_with_history(spark, folder, "zone-update")
    csv_folder = land_zone_lookup(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT, f"{root}/landing")
    return update_zone_dimension(lake, csv_folder, d.RUN_TIME)


def zone_dimension_update_null_safe_query(spark: SparkSession, folder: str) -> DataFrame:
    lake, root = _lake_with_history(spark, folder, "zone-update-null-safe")
    csv_folder = land_zone_lookup(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT, f"{root}/landing")
    return update_zone_dimension(lake, csv_folder, d.RUN_TIME, null_safe=True)


def _update_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    snapshot = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT))
    return read_zone_history(spark, folder), snapshot


def scd2_close_changed_query(spark: SparkSession, folder: str) -> DataFrame:
    history, snapshot = _update_inputs(spark, folder)
    return dim.close_changed(history, snapshot, d.RUN_TIME)


def scd2_changed_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    history, snapshot = _update_inputs(spark, folder)
    return dim.changed_keys(history, snapshot)


def scd2_insert_versions_query(spark: SparkSession, folder: str) -> DataFrame:
    history, snapshot = _update_inputs(spark, folder)
    return dim.new_versions_for_changed(history, snapshot, d.RUN_TIME)


def scd2_insert_new_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    history, snapshot = _update_inputs(spark, folder)
    return dim.new_keys(history, snapshot, d.RUN_TIME)


def zone_dimension_as_of_query(spark: SparkSession, folder: str) -> DataFrame:
    return dim.dimension_as_of(read_zone_history(spark, folder), d.AS_OF_INSTANT)


def zone_dimension_integrity_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_dimension_integrity(read_zone_history(spark, folder))


def zone_change_log_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_change_log(read_snapshots(spark, folder))


def apply_zone_corrections_query(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT))
    return dim.apply_corrections(spark, snapshot, DEFAULT_OVERRIDES, DEFAULT_ADDED_ROWS)


def zone_csv_round_trip_query(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "zone-csv")
    csv_folder = land_zone_lookup(read_snapshots(spark, folder), d.CSV_SNAPSHOT, root)
    return read_zone_csv(spark, csv_folder, infer=True)
