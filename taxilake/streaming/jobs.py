"""Structured Streaming jobs over a landing folder of trip files.

Each job reads the landing folder as a file stream with the declared trip schema
(no inference), keeps its progress in a checkpoint folder and writes through a sink
that commits each micro-batch once: the parquet and JSON file sinks keep a log of
committed files that readers honour, and the upserting sinks replace rows by key,
so replaying a batch after a failure writes the same rows again. Event-time state
is bounded by a watermark.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from taxilake.codes import MONTHLY
from taxilake.functions.decode import decode_trip_codes
from taxilake.functions.time import hour_start, ntz, ntz_micros, year_month
from taxilake.operators import dimension as dim
from taxilake.operators.cleanse import filter_trip_range
from taxilake.operators.enrich import enrich_trips
from taxilake.schemas import LANDED_TRIP_SCHEMA, PARTITION_MONTH, PICKUP, PROCESSED, ZONE_CSV_SCHEMA
from taxilake.sinks.export import EXPORT_PARTITIONS
from taxilake.sinks.external import JSON_OPTIONS
from taxilake.sinks.layers import LAYER_WRITES, Lakehouse, session_settings
from taxilake.sources.zones import CSV_OPTIONS, NULL_MARKER

# Event time outside this range is a meter glitch and never moves the watermark.
# Jobs on a live stream pass a range of their own; ``None`` as its end leaves it open.
EVENT_RANGE = (dt.date(2025, 4, 1), dt.date(2026, 1, 1))
# A row is accepted unless its pickup is this far behind the latest accepted pickup.
LATENESS = "36 days"
# Landed files are small and many; a micro-batch takes as many as make up this size.
BATCH_BYTES = 256 * 1024 * 1024
# Seen rows are kept on the executors' disks, not in their memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def read_landed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files as they land, oldest first: ``files_per_batch`` per micro-batch, or by default ``BATCH_BYTES`` of them."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(LANDED_TRIP_SCHEMA)
        .option(*limit)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


EVENT = "_event_time"


def plausible_event_time(trips: DataFrame, events=EVENT_RANGE) -> DataFrame:
    """Drop rows whose pickup is NULL or a meter glitch, before any watermark, and add
    the pickup as an instant (its wall-clock time read as UTC) for the watermark."""
    start, end = events
    kept = trips.where(F.col(PICKUP) >= ntz(start))
    if end is not None:
        kept = kept.where(F.col(PICKUP) < ntz(end))
    return kept.withColumn(EVENT, F.timestamp_micros(ntz_micros(PICKUP)))


def _run(spark: SparkSession, writer, until_done: bool, settings: dict[str, str] = LAYER_WRITES) -> StreamingQuery:
    # Reads keep the settings that a stream was started with; file sinks take those that hold when a batch is written.
    with session_settings(spark, settings):
        query = writer.trigger(availableNow=True).start()
        if until_done:
            query.awaitTermination()
    return query


# ---------------------------------------------------------------- bronze


def stream_bronze(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                  files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Append landed trip rows to bronze, each batch stamped with its commit time.

    The parquet file sink records committed files in its log, so a restart resumes
    after the last committed batch with no loss and no duplicate.
    """
    rows = read_landed_stream(spark, landing, files_per_batch).withColumn(PROCESSED, F.current_timestamp())
    writer = (
        rows.withColumn(PARTITION_MONTH, year_month(PICKUP))
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_MONTH)
        .outputMode("append")
    )
    return _run(spark, writer, until_done)


def register_stream_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register a stream sink folder as a table and return it without the partition
    column; readers see only committed files."""
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    df = spark.read.parquet(path)
    return df.drop(PARTITION_MONTH) if PARTITION_MONTH in df.columns else df


# ---------------------------------------------------------------- deduplication


def stream_dedup(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                 files_per_batch: int | None = None, until_done: bool = True) -> StreamingQuery:
    """Emit each distinct trip row once. Repeats share their pickup, so the state of
    seen rows is kept only until the watermark passes their pickup."""
    rows = plausible_event_time(read_landed_stream(spark, landing, files_per_batch))
    deduped = rows.withWatermark(EVENT, LATENESS).dropDuplicates(rows.columns).drop(EVENT)
    writer = (
        deduped.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(spark, writer, until_done, STATE_ON_DISK)


# ---------------------------------------------------------------- upserting aggregates


def upsert_by_key(path: str, keys: list[str], month_of: str):
    """A foreachBatch function keeping one row per key in a parquet folder
    partitioned by month: the batch's keys replace their rows, and only the months
    they fall in are rewritten (staged first, then a dynamic partition overwrite).
    Replaying a batch writes the same rows again."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is used several times below; computing it once keeps the
        # stateful aggregation behind it from running again.
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            rows = batch.withColumn(PARTITION_MONTH, year_month(month_of))
            if _has_rows(spark, path):
                months = [r[0] for r in rows.select(PARTITION_MONTH).distinct().collect()]
                current = spark.read.parquet(path).where(F.col(PARTITION_MONTH).isin(months))
                # NULL is a key like any other.
                fresh = rows.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
                same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys))
                kept = current.join(fresh, same, "left_anti").select(*rows.columns)
                rows = kept.unionByName(rows)
            staged = f"{path}-staging/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
            rows.write.mode("overwrite").parquet(staged)
            (
                spark.read.parquet(staged)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_MONTH)
                .parquet(path)
            )
        finally:
            batch.unpersist()

    return upsert


def _has_rows(spark: SparkSession, path: str) -> bool:
    """Whether the folder has been written yet."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an upserted folder, without the partition column."""
    return spark.read.parquet(path).drop(PARTITION_MONTH)


def daily_summary_updates(trips: DataFrame, events=EVENT_RANGE) -> DataFrame:
    """Streaming daily summary: one-day event-time windows under the lateness
    watermark, so a day's state is dropped once no accepted row can reach it."""
    kept = plausible_event_time(trips, events).withWatermark(EVENT, LATENESS)
    grouped = kept.groupBy(F.window(EVENT, "1 day"), F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("passenger_count").alias("avg_passengers_per_trip"),
        F.avg("trip_distance").alias("avg_distance_per_trip"),
        F.avg("fare_amount").alias("avg_fare_per_trip"),
        F.max("fare_amount").alias("max_fare"),
        F.min("fare_amount").alias("min_fare"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return grouped.drop("window")


def stream_daily_summary(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                         files_per_batch: int | None = None, until_done: bool = True, events=EVENT_RANGE) -> StreamingQuery:
    """Maintain the daily summary from the trip stream: every batch's changed days
    replace their rows in the folder."""
    updates = daily_summary_updates(read_landed_stream(spark, landing, files_per_batch), events)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_by_key(out_path, ["pickup_date"], "pickup_date"))
    )
    return _run(spark, writer, until_done)


def zone_hourly_updates(trips: DataFrame, events=EVENT_RANGE) -> DataFrame:
    """Trips and revenue per pickup zone in one-hour event-time windows."""
    kept = plausible_event_time(trips, events).withWatermark(EVENT, LATENESS)
    grouped = kept.groupBy(
        "PULocationID", F.window(EVENT, "1 hour"), hour_start(PICKUP).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"))
    return grouped.select(
        "PULocationID",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips",
        "total_revenue",
    )


def stream_zone_hourly_counts(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                              files_per_batch: int | None = None, until_done: bool = True, events=EVENT_RANGE) -> StreamingQuery:
    """Keep hourly pickups per zone: windows are updated while open and their state
    dropped once the watermark passes them; the table holds one row per window."""
    updates = zone_hourly_updates(read_landed_stream(spark, landing, files_per_batch), events)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_by_key(out_path, ["PULocationID", "window_start"], "window_start"))
    )
    return _run(spark, writer, until_done)


# ---------------------------------------------------------------- enriched export


def stream_enriched_export(spark: SparkSession, landing: str, zones: DataFrame, export_path: str,
                           checkpoint: str, files_per_batch: int | None = None, until_done: bool = True,
                           start=dt.date(2025, 5, 1), end=dt.date(2025, 11, 1)) -> StreamingQuery:
    """Decode, enrich and export window trips as they land, partitioned by vendor
    and pickup month; the JSON file sink's log makes restarts add no duplicate.

    ``zones`` is a static dimension (one row per id), joined to every batch.
    """
    rows = read_landed_stream(spark, landing, files_per_batch).withColumn(PROCESSED, F.current_timestamp())
    cleansed = decode_trip_codes(filter_trip_range(rows, start, end), MONTHLY)
    enriched = enrich_trips(cleansed, zones).withColumn("year_month", year_month(PICKUP))
    writer = (
        enriched.writeStream.format("json")
        .options(**JSON_OPTIONS)
        .option("path", export_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*EXPORT_PARTITIONS)
        .outputMode("append")
    )
    return _run(spark, writer, until_done)


# ---------------------------------------------------------------- zone dimension


def read_zone_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Landed zone lookup CSV files, one file per micro-batch, oldest first; the
    snapshot date is taken from the file's folder name (``snapshot_date=...``)."""
    schema = T.StructType(ZONE_CSV_SCHEMA.fields + [T.StructField("snapshot_date", T.DateType())])
    return (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", NULL_MARKER)
        .option("maxFilesPerTrigger", 1)
        .csv(landing)
    )


def zone_dimension_batches(lake: Lakehouse, table: tuple[str, str] = ("silver", "taxi_zone_lookup"),
                           on_reject: Callable[[int], None] | None = None):
    """A foreachBatch function applying each batch of lookup rows to the dimension as
    a type-2 update effective at the batch's snapshot date. Applying a snapshot twice
    changes nothing, so a replayed batch is harmless; a snapshot with a NULL or
    repeated id is skipped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        day = batch.agg(F.max("snapshot_date")).first()[0]
        run_time = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        snapshot = batch.select(
            F.col("LocationID").cast("int").alias("location_id"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone"),
            F.col("service_zone").alias("service_zone"),
        )
        current = lake.read(*table)
        try:
            updated = dim.apply_snapshot(current, snapshot, run_time)
        except dim.SnapshotRejected:
            if on_reject is not None:
                on_reject(batch_id)
            return
        lake.replace_table(updated, *table)

    return apply


def stream_zone_dimension(spark: SparkSession, landing: str, lake: Lakehouse, checkpoint: str,
                          until_done: bool = True) -> StreamingQuery:
    """Apply lookup files to the type-2 zone dimension as they land, batch by batch."""
    writer = (
        read_zone_stream(spark, landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(zone_dimension_batches(lake))
    )
    return _run(spark, writer, until_done)
