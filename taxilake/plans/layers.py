"""Layer jobs: the backfill, the monthly increment, file ingestion and maintenance.

Every stage writes its layer and the next stage reads that table back, as the
pipeline runs in production: a failed stage can be rerun from its input table, and
each write cuts the lineage. The backfill overwrites; the monthly run appends. The
jobs take a ``Lakehouse`` (where the layer tables live), the landed trip rows and
explicit times, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.codes import MONTHLY
from taxilake.functions.time import month_start, year_month
from taxilake.operators import cleanse, enrich, quality, reports, summary
from taxilake.plans.zones import DIMENSION, load_zone_dimension, update_zone_dimension
from taxilake.schemas import PARTITION_MONTH, PICKUP
from taxilake.sinks import export as exporting
from taxilake.sinks.layers import LAYER_WRITES, NULL_FOLDER, Lakehouse, is_inside, session_settings, table_location
from taxilake.sources import layouts
from taxilake.sources import trips as landed

BRONZE = ("bronze", "yellow_trips_raw")
CLEANSED = ("silver", "yellow_trips_cleansed")
ENRICHED = ("silver", "yellow_trips_enriched")
GOLD = ("gold", "daily_trip_summary")
CHECKED = ("silver", "checked_trips")
CLEAN = ("silver", "clean_trips")
QUARANTINE = ("silver", "quarantined_trips")
SUBTOTALS = ("gold", "revenue_subtotals")
EXPORT_TABLE = "export.yellow_trips_export"


@dataclass
class Pipeline:
    """Where one pipeline keeps its tables and its export folder."""

    lake: Lakehouse
    export_path: str
    export_table: str = EXPORT_TABLE

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def read(self, layer: tuple[str, str], since=None, until=None) -> DataFrame:
        return self.lake.read(*layer, since=since, until=until)

    def export(self) -> DataFrame:
        return self.spark.table(self.export_table)


def check_landed_schema(rows: DataFrame) -> None:
    """Stop before any write when the landed files lack an expected column or type."""
    if not quality.schema_matches(rows.schema):
        raise quality.SchemaDrift("landed trip files do not have the expected columns and types")


# ---------------------------------------------------------------- backfill


def backfill_bronze(p: Pipeline, landed_rows: DataFrame, load_time: dt.datetime | None) -> None:
    """Bronze from every landed file, stamped with one load time, overwritten."""
    check_landed_schema(landed_rows)
    p.lake.overwrite(cleanse.stamp_processed_time(landed_rows, load_time), *BRONZE)


def backfill_any_layout(p: Pipeline, root: str, load_time: dt.datetime | None,
                        pattern: str = "landing/trips/*/*.parquet") -> None:
    """Bronze from the monthly files under ``root``, whatever layout each was published in.

    Stops before it writes if a file can't be read or a value does not fit today's layout."""
    backfill_bronze(p, layouts.read_any_layout(p.spark, root, pattern), load_time)


def backfill_cleansed(p: Pipeline, start=cleanse.BACKFILL_START, end=cleanse.BACKFILL_END) -> None:
    p.lake.overwrite(cleanse.cleanse_backfill(p.read(BRONZE), start, end), *CLEANSED)


def backfill_enriched(p: Pipeline) -> None:
    p.lake.overwrite(enrich.enrich_trips(p.read(CLEANSED), p.read(DIMENSION)), *ENRICHED)


def backfill_gold(p: Pipeline) -> None:
    p.lake.overwrite(summary.daily_summary_rounded(p.read(ENRICHED)), *GOLD, month_of="pickup_date")


def export_full(p: Pipeline) -> DataFrame:
    """Replace the export with every enriched trip and register it as a table."""
    enriched = p.read(ENRICHED)
    exporting.write_export(enriched, p.export_path, mode="overwrite")
    schema = exporting.export_schema(enriched.schema)
    return exporting.register_export_table(p.spark, p.export_table, p.export_path, schema)


def run_backfill(p: Pipeline, landed_rows: DataFrame, zone_csv: str, load_time: dt.datetime | None,
                 start=cleanse.BACKFILL_START, end=cleanse.BACKFILL_END, with_export: bool = True) -> None:
    """Rebuild every layer: bronze, the zone dimension, cleansed (window and backfill
    labels), enriched, rounded gold and, optionally, the JSON export."""
    backfill_bronze(p, landed_rows, load_time)
    load_zone_dimension(p.lake, zone_csv, load_time)
    backfill_cleansed(p, start, end)
    backfill_enriched(p)
    backfill_gold(p)
    if with_export:
        export_full(p)


# ---------------------------------------------------------------- monthly run


@dataclass
class MonthResult:
    """What one monthly run appended, layer by layer (lazy reads)."""

    bronze: DataFrame
    cleansed: DataFrame
    enriched: DataFrame
    gold: DataFrame
    export: DataFrame


def run_month(p: Pipeline, landed_rows: DataFrame, month, zone_csv: str | None,
              load_time: dt.datetime | None, run_time: dt.datetime | None,
              folder_template: str = landed.DEFAULT_FOLDER_TEMPLATE) -> MonthResult:
    """Add one processing month to every layer, appending as the pipeline always has.

    Bronze gets the month's landed folder, whatever the pickups; the zone dimension
    takes the new lookup; cleansed, enriched, gold and the export get the month's
    trips (pickup date in the month and drop-off date before the next). Each stage
    passes on the rows it appended, not what its table held before. No duplicate
    check: a rerun appends again.
    """
    first = month_start(month)
    folder = landed.landed_files_in_month_range(first.year, [first.month], folder_template)[0]
    check_landed_schema(landed_rows)
    new_bronze = cleanse.stamp_processed_time(landed.trips_of_folder(landed_rows, folder), load_time)
    p.lake.append(new_bronze, *BRONZE)
    if zone_csv is not None:
        update_zone_dimension(p.lake, zone_csv, run_time)

    # Late drop-offs aside, the month's trips lie in its own and later pickup months.
    cleansed = staged(p, cleanse.cleanse_month(p.read(BRONZE, since=first), first, MONTHLY), "cleansed")
    p.lake.append(cleansed, *CLEANSED)
    enriched = staged(p, enrich.enrich_trips(cleansed, p.read(DIMENSION)), "enriched")
    p.lake.append(enriched, *ENRICHED)
    gold = staged(p, summary.daily_summary(enriched), "gold")
    p.lake.append(gold, *GOLD, month_of="pickup_date")
    return MonthResult(new_bronze, cleansed, enriched, gold, append_export(p, enriched))


def store_batch(rows: DataFrame, path: str) -> None:
    """Write the rows of one stage to a folder of their own, packed tightly since their layer holds them too."""
    with session_settings(rows.sparkSession, LAYER_WRITES):
        rows.write.option("compression", "zstd").parquet(path)


def staged(p: Pipeline, rows: DataFrame, stage: str) -> DataFrame:
    """Rows of one stage, stored apart from its layer so that the next stage reads just them."""
    path = f"{p.lake.root}/monthly-runs/staged/{stage}-{uuid.uuid4().hex[:12]}"
    store_batch(rows, path)
    return p.spark.read.schema(rows.schema).parquet(path)


def append_export(p: Pipeline, rows: DataFrame) -> DataFrame:
    """Append stored trips to the export; the first append also registers the table.
    Returns the appended records as read back from the files."""
    return exporting.append_and_read_back(rows, p.export_table, p.export_path)


# ---------------------------------------------------------------- ingestion


def ingest_month_range(p: Pipeline, landed_rows: DataFrame, year: int, months, load_time: dt.datetime | None,
                       folder_template: str = landed.DEFAULT_FOLDER_TEMPLATE) -> DataFrame:
    """Load the landed folders of a range of months into bronze in one read."""
    folders = landed.landed_files_in_month_range(year, months, folder_template)
    check_landed_schema(landed_rows)
    rows = landed.rows_of_folders(landed_rows, folders)
    p.lake.overwrite(cleanse.stamp_processed_time(rows, load_time), *BRONZE)
    return p.read(BRONZE)


# ---------------------------------------------------------------- clean and faulty trips


def split_faulty_trips(p: Pipeline, landed_rows: DataFrame, **limits) -> DataFrame:
    """Write trips without a fault and trips with one, and why, to a table each; returns the faulty ones."""
    p.lake.overwrite(quality.with_fault_reasons(landed_rows, **limits), *CHECKED)
    checked = p.read(CHECKED)
    p.lake.overwrite(checked.where("size(reasons) = 0").drop("reasons"), *CLEAN)
    p.lake.overwrite(checked.where("size(reasons) > 0"), *QUARANTINE)
    return p.read(QUARANTINE)


def revenue_subtotals(p: Pipeline) -> DataFrame:
    """Trips and revenue of the enriched layer by vendor, borough, payment and month with all subtotals, as a gold table."""
    p.lake.replace_table(reports.revenue_subtotals(p.read(ENRICHED)), *SUBTOTALS)
    return p.read(SUBTOTALS)


# ---------------------------------------------------------------- maintenance


def purge_from_date(p: Pipeline, day) -> None:
    """Delete trips with a pickup on or after ``day`` from bronze, cleansed and
    enriched, and those days from gold. NULL pickups stay; the export and the
    landed files are not touched."""
    for layer in (BRONZE, CLEANSED, ENRICHED):
        if p.lake.exists(*layer):
            p.lake.purge_from(*layer, day, ts_col=PICKUP)
    if p.lake.exists(*GOLD):
        p.lake.purge_from(*GOLD, day, ts_col="pickup_date")


def rebuild_months_from(p: Pipeline, day, reload_time: dt.datetime | None, landed_rows: DataFrame,
                        cleansing=cleanse.cleanse_trips, summarise=summary.daily_summary) -> None:
    """After a purge from ``day``: reload landed rows with a pickup on or after it,
    then rebuild cleansed, enriched, gold and the export for those months, each trip
    in the month of its pickup. ``cleansing`` and ``summarise`` are the steps that
    filled the layers before, so that they end as they were."""
    reload = cleanse.stamp_processed_time(cleanse.filter_pickup_from(landed_rows, day), reload_time)
    p.lake.append(reload, *BRONZE)
    months = sorted(r[0] for r in reload.select(year_month(PICKUP)).distinct().collect() if r[0] is not None)
    for m in months:
        replace_month(p, dt.date.fromisoformat(m + "-01"), None, cleansing, summarise)


def replace_month(p: Pipeline, month, bronze_rows: DataFrame | None,
                  cleansing=cleanse.cleanse_trips, summarise=summary.daily_summary) -> None:
    """Make every layer hold month ``month`` exactly once, months assigned by pickup
    alone. With ``bronze_rows`` the month is replaced in bronze first; the later
    layers are rebuilt from bronze's month, with the open version of each zone."""
    first = month_start(month)
    key = first.strftime("%Y-%m")
    if bronze_rows is not None:
        p.lake.replace_month(bronze_rows, *BRONZE, first)
    month_bronze = cleanse.filter_pickup_month(p.read(BRONZE, first, first), first)
    p.lake.replace_month(cleansing(month_bronze), *CLEANSED, first)
    month_cleansed = cleanse.filter_pickup_month(p.read(CLEANSED, first, first), first)
    p.lake.replace_month(enrich.enrich_trips(month_cleansed, enrich.open_versions(p.read(DIMENSION))), *ENRICHED, first)
    month_enriched = cleanse.filter_pickup_month(p.read(ENRICHED, first, first), first)
    p.lake.replace_month(summarise(month_enriched), *GOLD, first, month_of="pickup_date")
    if is_inside(p.spark, table_location(p.spark, p.export_table), p.export_path):
        exporting.replace_export_months(p.spark, cleanse.filter_pickup_month(p.read(ENRICHED, first, first), first), p.export_table, [key])
    else:
        append_export(p, cleanse.filter_pickup_month(p.read(ENRICHED, first, first), first))


def rerun_month(p: Pipeline, landed_rows: DataFrame, month, load_time: dt.datetime | None) -> DataFrame:
    """Rerun one month after a failure: each layer ends with that month's trips
    once, stamped with this run's load time. Returns cleansed's month."""
    first = month_start(month)
    rows = cleanse.stamp_processed_time(cleanse.filter_pickup_month(landed_rows, first), load_time)
    replace_month(p, first, rows)
    return cleanse.filter_pickup_month(p.read(CLEANSED, first, first), first)


def seed_dimension_from(p: Pipeline, dimension: DataFrame) -> None:
    p.lake.replace_table(dimension, *DIMENSION)


def month_counts(p: Pipeline, layer: tuple[str, str]) -> DataFrame:
    """``year_month`` and ``total_records`` of a layer with one row per trip, from the footers of its files alone."""
    month = F.regexp_extract("path", f"{PARTITION_MONTH}=([^/]+)/", 1)
    files = layouts.file_footers(p.spark, f"{p.lake.location(*layer)}/*/*.parquet").where("rows > 0")
    return files.groupBy(F.nullif(month, F.lit(NULL_FOLDER)).alias("year_month")).agg(F.sum("rows").alias("total_records"))


def layer_month_counts(p: Pipeline) -> DataFrame:
    """Rows per pickup month in every layer (gold sums its trip counts; the export
    counts its stored months)."""
    def counts(df: DataFrame, layer: str, month_col, total) -> DataFrame:
        return df.groupBy(month_col.alias("year_month")).agg(total.cast("bigint").alias("total_records")).select(
            F.lit(layer).alias("layer"), "year_month", "total_records"
        )

    ones = F.count(F.lit(1))
    by_trip = {"bronze": BRONZE, "cleansed": CLEANSED, "enriched": ENRICHED}
    parts = [
        *(month_counts(p, layer).select(F.lit(name).alias("layer"), "year_month", "total_records") for name, layer in by_trip.items()),
        counts(p.read(GOLD), "gold", year_month("pickup_date"), F.sum("total_trips")),
        counts(p.export(), "export", F.col("year_month"), ones),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
