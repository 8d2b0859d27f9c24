"""Which landed files bronze holds, from which load, and the job that repairs repeated or missed loads.

The record has one row for each data file of bronze, landed file and load. It is kept up to date by listing bronze's
data files: only those not seen before are read, two columns of them, and entries of files that are gone do
not count. So it follows every writer, purge and crash, and costs nothing while bronze stays as it is. Loads
of landed files without rows leave no trace in bronze and are noted apart.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.operators import cleanse, quality
from taxilake.plans.layers import BRONZE, Pipeline
from taxilake.schemas import PARTITION_MONTH, PROCESSED, SOURCE_FILE
from taxilake.sinks.files import append_parquet
from taxilake.sinks.layers import has_entries
from taxilake.sources.trips import rows_of_files

LOAD = [SOURCE_FILE, PROCESSED]
RECORD = f"data_file string, {SOURCE_FILE} string, {PROCESSED} timestamp, rows long"
NOTES = f"{SOURCE_FILE} string, {PROCESSED} timestamp, dropped boolean"


def _kept(p: Pipeline, name: str, schema: str) -> DataFrame:
    folder = f"{p.lake.root}/loads/{name}"
    if not has_entries(p.spark, f"{folder}/*.parquet"):
        return p.spark.createDataFrame([], schema)
    return p.spark.read.schema(schema).parquet(folder)


def recorded_rows(p: Pipeline) -> DataFrame:
    """Rows of bronze per data file, landed file and load."""
    pattern = f"{p.lake.location(*BRONZE)}/*/*.parquet"
    if not has_entries(p.spark, pattern):
        return p.spark.createDataFrame([], RECORD)
    path = F.col("_metadata.file_path").alias("data_file")
    there = p.spark.read.format("binaryFile").load(pattern).select("path", path)
    # Paths only, as Spark's own file listing holds them.
    new = there.join(_kept(p, "record", RECORD), "data_file", "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if paths:
        rows = p.spark.read.schema(f"{SOURCE_FILE} string, {PROCESSED} timestamp").parquet(*paths)
        counts = rows.groupBy(path, *LOAD).agg(F.count(F.lit(1)).alias("rows"))
        # A data file without rows is recorded too, so that it is not read again.
        append_parquet(new.select("data_file").join(counts, "data_file", "left").fillna(0, "rows").coalesce(1), f"{p.lake.root}/loads/record")
    return _kept(p, "record", RECORD).join(there.select("data_file"), "data_file", "left_semi")


def without_rows(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Those of ``files`` (source_file) that ``trips`` has no rows of. Trips are reduced to their files first, so the
    join stays small even where all of it runs in one task."""
    return files.join(trips.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti")


def note_empty_loads(p: Pipeline, loads: DataFrame, dropped: bool = False) -> None:
    """Note loads (source_file, processed_timestamp) of landed files without rows, or that such loads no longer count."""
    append_parquet(loads.select(*LOAD, F.lit(dropped).alias("dropped")).coalesce(1), f"{p.lake.root}/loads/notes")


def recorded_loads(p: Pipeline) -> DataFrame:
    """One row per landed file and load that bronze holds, with its ``rows``."""
    held = recorded_rows(p).where(F.col(SOURCE_FILE).isNotNull()).groupBy(*LOAD).agg(F.sum("rows").alias("rows"))
    notes = _kept(p, "notes", NOTES).groupBy(*LOAD).agg(F.max("dropped").alias("dropped")).where("not dropped")
    return held.unionByName(notes.select(*LOAD, F.lit(0).cast("long").alias("rows")))


def landed_files(listing: DataFrame) -> DataFrame:
    """The trip files with content in a folder listing."""
    return listing.where(F.col("path").endswith(".parquet") & (F.col("length") > 0))


def ingest_new_files(p: Pipeline, landed_rows: DataFrame, listing: DataFrame,
                     load_time: dt.datetime | None) -> tuple[DataFrame, bool]:
    """Append the rows of landed files that bronze has no load of; report whether any file was new.

    Files are checked before anything is written. A second run finds nothing new, nor does it for files without rows.
    """
    new = landed_files(listing).select("path", "length").distinct().join(
        recorded_loads(p).select(F.col(SOURCE_FILE).alias("path")), "path", "left_anti"
    )
    # One short row per new file, never trip rows.
    paths = [(r.path,) for r in new.select("path").collect()]
    rows = cleanse.stamp_processed_time(landed_rows, load_time)
    if not paths:
        return rows.where(F.lit(False)), False
    new = p.spark.createDataFrame(paths, "path string")
    report = quality.landing_schema_report(listing.join(new, "path", "left_semi"), landed_rows)
    quality.assert_loadable(report)
    rows = rows_of_files(rows, new)
    p.lake.append(rows, *BRONZE)
    empty = report.where("rows = 0").select(F.col("path").alias(SOURCE_FILE), cleanse.load_time_literal(load_time).alias(PROCESSED))
    note_empty_loads(p, empty)
    return rows, True


def planned_repairs(p: Pipeline, listing: DataFrame) -> DataFrame:
    """One row per landed or loaded file: its loads, the rows bronze has of it, the last load and what to do.

    ``gone``: no longer landed, left as it is; ``load``: never loaded; ``reload``: published again since its last
    load; ``drop copies``: loaded more than once; ``keep``: all is well.
    """
    loaded = recorded_loads(p).groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("loads"), F.max(PROCESSED).alias("last_load"), F.sum("rows").alias("rows")
    )
    landed = landed_files(listing).groupBy(F.col("path").alias(SOURCE_FILE)).agg(F.max("modification_time").alias("published"))
    action = (
        F.when(F.col("published").isNull(), "gone")
        .when(F.col("last_load").isNull(), "load")
        .when(F.col("published") > F.col("last_load"), "reload")
        .when(F.col("loads") > 1, "drop copies")
        .otherwise("keep")
    )
    return landed.join(loaded, SOURCE_FILE, "full").select(
        SOURCE_FILE, F.coalesce("loads", F.lit(0)).alias("loads"), action.alias("action"), F.coalesce("rows", F.lit(0)).alias("rows"), "last_load"
    )


def repair_loads(p: Pipeline, landed_rows: DataFrame, listing: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Make bronze hold every landed file exactly once, as last published; files that are no longer landed stay.

    Missing and republished files are appended first, then all but the last load of each landed file are removed,
    only from months that hold such rows. A run cut off in between leaves copies that the next one drops.
    Returns ``source_file``, ``loads``, ``action``, ``rows_before`` and ``rows_after``.
    """
    folder = f"{p.lake.root}/loads/repairs/{uuid.uuid4().hex[:12]}"
    planned_repairs(p, listing).write.parquet(folder)
    plan = p.spark.read.parquet(folder)

    to_load = plan.where(F.col("action").isin("load", "reload"))
    if not to_load.isEmpty():
        rows = rows_of_files(landed_rows, to_load, SOURCE_FILE)
        p.lake.append(cleanse.stamp_processed_time(rows, run_time), *BRONZE)
        empty = without_rows(to_load, landed_rows)
        note_empty_loads(p, empty.select(SOURCE_FILE, cleanse.load_time_literal(run_time).alias(PROCESSED)))

    landed = plan.where("action != 'gone'").select(SOURCE_FILE)
    last = recorded_loads(p).join(landed, SOURCE_FILE, "left_semi").groupBy(SOURCE_FILE).agg(F.max(PROCESSED).alias("last_load"))
    remove_older_loads(p, last)
    after = recorded_loads(p).groupBy(SOURCE_FILE).agg(F.sum("rows").alias("rows_after"))
    return plan.join(after, SOURCE_FILE, "left").select(
        SOURCE_FILE, "loads", "action", F.col("rows").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def remove_older_loads(p: Pipeline, last: DataFrame) -> None:
    """Remove the rows of each file in ``last`` (source_file, last_load) that an earlier load brought.

    The record tells which months have such rows; no other is read or written."""
    older = lambda loads: loads.join(last, SOURCE_FILE).where(F.col(PROCESSED) < F.col("last_load"))
    month = F.regexp_extract("data_file", f"{PARTITION_MONTH}=([^/]+)/", 1)
    months = [r[0] for r in older(recorded_rows(p)).select(month).distinct().collect()]
    note_empty_loads(p, older(recorded_loads(p).where("rows = 0")), dropped=True)
    if months:
        rows = p.lake.read_months(*BRONZE, months)
        keep = F.col("last_load").isNull() | (F.col(PROCESSED) >= F.col("last_load"))
        p.lake.rewrite_months(rows.join(last, SOURCE_FILE, "left").where(keep).select(*rows.columns), *BRONZE, months)
