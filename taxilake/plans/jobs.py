"""Layer jobs as runnable queries: each builds a fresh lakehouse under the session's
shared folder, runs the job on the landed tables and returns what the job's users
look at (a layer read back, an appended batch or a report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import quality, reports
from taxilake.operators.cleanse import cleanse_backfill
from taxilake.operators.summary import daily_summary_rounded
from taxilake.plans import defaults as d
from taxilake.plans import layers as L
from taxilake.plans import gold, loads, monthly, recovery, renaming
from taxilake.plans.zones import land_zone_lookup
from taxilake.schemas import PROCESSED, SOURCE_FILE
from taxilake.session import run_folder
from taxilake.sinks import export as exporting
from taxilake.sinks.external import ExternalTable
from taxilake.sinks.files import append_csv, append_parquet, read_csv_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.sources.tables import read_named_table
from taxilake.sources.trips import read_landed_trips
from taxilake.sources.zones import (
    NULL_MARKER,
    read_snapshots,
    read_zone_history,
    snapshot_as_dimension_input,
    zone_snapshot,
)


def new_pipeline(spark: SparkSession, name: str) -> tuple[L.Pipeline, str]:
    root = run_folder(spark, name)
    return L.Pipeline(Lakehouse(spark, root), f"{root}/export/yellow_trips_export"), root


def _backfill(spark: SparkSession, folder: str, name: str, with_export: bool) -> L.Pipeline:
    p, root = new_pipeline(spark, name)
    csv = land_zone_lookup(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT, f"{root}/landing")
    L.run_backfill(p, read_landed_trips(spark, folder), csv, d.LOAD_TIME, d.BACKFILL_START, d.BACKFILL_END,
                   with_export=with_export)
    return p


# ---------------------------------------------------------------- backfill


def bronze_backfill_load_query(spark: SparkSession, folder: str) -> DataFrame:
    p, _ = new_pipeline(spark, "bronze-backfill")
    L.backfill_bronze(p, read_landed_trips(spark, folder), d.LOAD_TIME)
    return p.read(L.BRONZE)


def cleansed_backfill_load_query(spark: SparkSession, folder: str) -> DataFrame:
    p, _ = new_pipeline(spark, "cleansed-backfill")
    L.backfill_bronze(p, read_landed_trips(spark, folder), d.LOAD_TIME)
    L.backfill_cleansed(p, d.BACKFILL_START, d.BACKFILL_END)
    return p.read(L.CLEANSED)


def enriched_backfill_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return _backfill(spark, folder, "enriched-backfill", with_export=False).read(L.ENRICHED)


def gold_backfill_load_query(spark: SparkSession, folder: str) -> DataFrame:
    return _backfill(spark, folder, "gold-backfill", with_export=False).read(L.GOLD)


def backfill_all_layers_query(spark: SparkSession, folder: str) -> DataFrame:
    return _backfill(spark, folder, "backfill", with_export=True).read(L.GOLD)


def export_json_full_query(spark: SparkSession, folder: str) -> DataFrame:
    return _backfill(spark, folder, "export-full", with_export=True).export()


def register_external_export_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the export folder, forget the table, then register the files again with
    a declared schema and discovered partitions."""
    p = _backfill(spark, folder, "register-export", with_export=True)
    spark.sql(f"DROP TABLE IF EXISTS {p.export_table}")
    schema = exporting.export_schema(p.read(L.ENRICHED).schema)
    return exporting.register_export_table(spark, p.export_table, p.export_path, schema)


def daily_series_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_series(_backfill(spark, folder, "daily-series", with_export=False).read(L.GOLD))


def monthly_counts_gold_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_counts_gold(_backfill(spark, folder, "counts-gold", with_export=False).read(L.GOLD))


def monthly_counts_export_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_counts_export(_backfill(spark, folder, "counts-export", with_export=True).export())


def layer_count_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    return L.layer_month_counts(_backfill(spark, folder, "reconcile", with_export=True))


def trip_revenue_subtotals_query(spark: SparkSession, folder: str) -> DataFrame:
    return L.revenue_subtotals(_backfill(spark, folder, "subtotals", with_export=False))


def refresh_enriched_zones_query(spark: SparkSession, folder: str) -> DataFrame:
    """Backfilled trips whose zone names a later lookup changes, as they are once it is applied."""
    p = _backfill(spark, folder, "refresh-zones", with_export=True)
    lookup = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT))
    return renaming.refresh_zone_names(p, lookup)


# ---------------------------------------------------------------- landing and ingestion


def quarantine_bad_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """Landed trips with something wrong, and what it is."""
    p, _ = new_pipeline(spark, "quarantine")
    return L.split_faulty_trips(p, read_landed_trips(spark, folder))


def validate_landing_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    listing = read_named_table(spark, folder, "landing_listing")
    return quality.landing_schema_report(listing, read_landed_trips(spark, folder))


def ingest_month_range_query(spark: SparkSession, folder: str) -> DataFrame:
    p, _ = new_pipeline(spark, "ingest-range")
    return L.ingest_month_range(p, read_landed_trips(spark, folder), d.BACKFILL_YEAR, d.BACKFILL_MONTHS, d.LOAD_TIME)


def trip_parquet_append_query(spark: SparkSession, folder: str) -> DataFrame:
    target = f"{run_folder(spark, 'parquet-append')}/trips"
    rows = read_landed_trips(spark, folder)
    append_parquet(rows, target)
    append_parquet(rows, target)
    return spark.read.parquet(target)


def trip_csv_append_query(spark: SparkSession, folder: str) -> DataFrame:
    """Append all earlier months' files, then the processing month's, and read the folder back."""
    target = f"{run_folder(spark, 'csv-append')}/trips"
    rows = read_landed_trips(spark, folder)
    last = F.col(SOURCE_FILE).startswith(f"landing/trips/{d.PROCESSING_MONTH:%Y-%m}/")
    append_csv(rows.where(~last), target, null_value=NULL_MARKER)
    append_csv(rows.where(last), target, null_value=NULL_MARKER)
    return read_csv_folder(spark, target, rows.schema, NULL_MARKER)


def save_external_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips as a table by payment type and month: earlier months' files replace it, the last month's are added."""
    path = f"{run_folder(spark, 'external-table')}/trips_by_payment"
    table = ExternalTable("export.trips_by_payment", path, "parquet", ("payment_type", "year_month"))
    rows = exporting.with_year_month(read_landed_trips(spark, folder))
    last = F.col(SOURCE_FILE).startswith(f"landing/trips/{d.PROCESSING_MONTH:%Y-%m}/")
    table.save(rows.where(~last), "overwrite")
    return table.save(rows.where(last), "append")


def _loaded_state(spark: SparkSession, folder: str, name: str) -> L.Pipeline:
    """Bronze as the list of loads says it was filled: each load of a file holds that
    file's rows, stamped with that load's time; loads of files without rows are noted."""
    p, _ = new_pipeline(spark, name)
    log = read_named_table(spark, folder, "ingested_files")
    trips = read_landed_trips(spark, folder)
    bronze = trips.join(log, SOURCE_FILE).select(*trips.columns, F.col(PROCESSED).cast("timestamp"))
    p.lake.overwrite(bronze, *L.BRONZE)
    loads.note_empty_loads(p, loads.without_rows(log.withColumn(PROCESSED, F.col(PROCESSED).cast("timestamp")), trips))
    return p


def repair_bronze_loads_query(spark: SparkSession, folder: str) -> DataFrame:
    """What it took to make bronze hold every landed file exactly once."""
    p = _loaded_state(spark, folder, "repair-loads")
    listing = read_named_table(spark, folder, "landing_listing")
    return loads.repair_loads(p, read_landed_trips(spark, folder), listing, d.LOAD_TIME)


def ingest_new_files_query(spark: SparkSession, folder: str) -> DataFrame:
    p = _loaded_state(spark, folder, "ingest-new")
    listing = read_named_table(spark, folder, "landing_listing")
    rows, _ = loads.ingest_new_files(p, read_landed_trips(spark, folder), listing, d.LOAD_TIME)
    return rows


def gold_upsert_changed_days_query(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after new files have landed: only the days they touch are summarised anew."""
    p = _loaded_state(spark, folder, "gold-upsert")
    gold.refresh_gold(p)
    listing = read_named_table(spark, folder, "landing_listing")
    loads.ingest_new_files(p, read_landed_trips(spark, folder), listing, d.LOAD_TIME)
    return gold.refresh_gold(p)


# ---------------------------------------------------------------- monthly increment


def _month_run(spark: SparkSession, folder: str, name: str) -> L.MonthResult:
    p, root = new_pipeline(spark, name)
    trips = read_landed_trips(spark, folder)
    L.ingest_month_range(p, trips, d.BACKFILL_YEAR, d.BACKFILL_MONTHS, d.LOAD_TIME)
    L.seed_dimension_from(p, read_zone_history(spark, folder))
    csv = land_zone_lookup(read_snapshots(spark, folder), d.UPDATE_SNAPSHOT, f"{root}/landing")
    return L.run_month(p, trips, d.PROCESSING_MONTH, csv, d.LOAD_TIME, d.RUN_TIME)


def bronze_monthly_append_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "bronze-month").bronze


def cleansed_monthly_append_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "cleansed-month").cleansed


def enriched_monthly_append_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "enriched-month").enriched


def gold_monthly_append_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "gold-month").gold


def export_json_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "export-month").export


def monthly_increment_query(spark: SparkSession, folder: str) -> DataFrame:
    return _month_run(spark, folder, "monthly-increment").gold


def resume_failed_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per layer before and after a run that failed past the enriched layer is resumed."""
    p, _ = new_pipeline(spark, "resume-month")
    L.backfill_bronze(p, read_landed_trips(spark, folder), d.LOAD_TIME)
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    zones = monthly.one_row_per_zone(zones)
    monthly.MonthlyRun(p, d.PICKUP_MONTH, zones).finish()
    run = monthly.MonthlyRun(p, d.PROCESSING_MONTH, zones)
    run.cleanse()
    run.enrich()
    before = monthly.trips_per_layer(p)
    run.finish()
    after = monthly.trips_per_layer(p)
    rows = [(layer, before[layer], after[layer]) for layer in before]
    return spark.createDataFrame(rows, "layer string, trips_before long, trips_after long")


def recover_missed_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    """The trips that the monthly runs from May to November missed, once they are in the later layers."""
    p, _ = new_pipeline(spark, "recover-missed")
    L.backfill_bronze(p, read_landed_trips(spark, folder), d.LOAD_TIME)
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    zones, months = monthly.one_row_per_zone(zones), (d.BACKFILL_START, d.PROCESSING_MONTH)
    recovery.replay_monthly_runs(p, zones, *months)
    return recovery.recover_missed_trips(p, zones, *months).drop(PROCESSED)


# ---------------------------------------------------------------- maintenance


def purge_from_date_query(spark: SparkSession, folder: str) -> DataFrame:
    p = _backfill(spark, folder, "purge", with_export=False)
    L.purge_from_date(p, d.PURGE_DATE)
    return p.read(L.BRONZE)


def purge_and_reload_query(spark: SparkSession, folder: str) -> DataFrame:
    p = _backfill(spark, folder, "purge-reload", with_export=True)
    L.purge_from_date(p, d.PURGE_DATE)
    L.rebuild_months_from(p, d.PURGE_DATE, d.SECOND_LOAD_TIME, read_landed_trips(spark, folder),
                          cleanse_backfill, daily_summary_rounded)
    return p.read(L.BRONZE)


def monthly_rerun_replace_query(spark: SparkSession, folder: str) -> DataFrame:
    p = _backfill(spark, folder, "rerun", with_export=True)
    trips = read_landed_trips(spark, folder)
    L.rerun_month(p, trips, d.PROCESSING_MONTH, d.LOAD_TIME)
    return L.rerun_month(p, trips, d.PROCESSING_MONTH, d.SECOND_LOAD_TIME)
