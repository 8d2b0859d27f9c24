"""Writers and jobs whose memory and disk use must not outgrow their input. All rows are made up."""

import datetime as dt
import re
from pathlib import Path

import pytest

from taxilake.operators import spread
from taxilake.operators.quality import duplicate_trip_report
from taxilake.operators.trip_patterns import shareable_trips_by_route
from taxilake.plans import loads
from taxilake.plans.layers import store_batch
from taxilake.schemas import LANDED_TRIP_SCHEMA, PICKUP, SOURCE_FILE
from taxilake.session import run_folder
from taxilake.sinks import export, files
from taxilake.sinks.layers import OPEN_FOLDERS, Lakehouse, session_settings
from taxilake.streaming import jobs as streams


def trips(spark, n, **values):
    """``n`` trips, one a day."""
    start = dt.datetime(2025, 5, 1)
    rows = [{PICKUP: start + dt.timedelta(days=i), "tpep_dropoff_datetime": start + dt.timedelta(days=i, minutes=9), SOURCE_FILE: "a", **values} for i in range(n)]
    return spark.createDataFrame([tuple(r.get(c) for c in LANDED_TRIP_SCHEMA.fieldNames()) for r in rows], LANDED_TRIP_SCHEMA)


def test_months_are_written_without_a_sort(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-unsorted"), "unsorted_")
    lake.overwrite(trips(spark, 90), "bronze", "trips")
    trips(spark, 90).selectExpr("*", f"date_format({PICKUP}, 'yyyy-MM') AS pickup_month").createOrReplaceTempView("new_trips")
    with session_settings(spark, OPEN_FOLDERS):
        plan = spark.sql("EXPLAIN INSERT INTO unsorted_bronze.trips SELECT * FROM new_trips").first()[0]
    assert "Insert" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    lake.append(trips(spark, 90), "bronze", "trips")
    assert lake.read("bronze", "trips").count() == 180
    assert sorted(lake.months("bronze", "trips")) == ["2025-05", "2025-06", "2025-07"]


def test_large_files_among_small_ones_are_shared_out(spark):
    root = run_folder(spark, "test-shared-out")
    spark.range(400_000).selectExpr("id", "rand(1) AS x").repartition(4).write.parquet(f"{root}/in")
    spark.range(40).selectExpr("id", "rand(2) AS x").repartition(40).write.mode("append").parquet(f"{root}/in")
    store_batch(spark.read.parquet(f"{root}/in"), f"{root}/out")
    rows = [r["count"] for r in spark.read.parquet(f"{root}/out").groupBy("_metadata.file_path").count().collect()]
    assert sum(rows) == 400_040 and max(rows) <= 200_040


def test_streams_write_under_their_settings(spark):
    root, seen = run_folder(spark, "test-stream-settings"), []
    trips(spark, 5).write.parquet(f"{root}/in")
    writer = streams.read_landed_stream(spark, f"{root}/in").writeStream.option("checkpointLocation", f"{root}/chk")
    name = "spark.sql.maxConcurrentOutputFileWriters"
    streams._run(spark, writer.foreachBatch(lambda batch, _: seen.append(spark.conf.get(name))), until_done=True)
    assert seen == ["100"] and spark.conf.get(name) == "0"


def test_export_files_are_compressed(spark):
    path = run_folder(spark, "test-compressed")
    rows = trips(spark, 40).selectExpr("*", "'Helix' AS vendor")
    export.write_export(rows, path)
    written = [f.name for f in Path(path).rglob("part-*")]
    assert written and all(name.endswith(".json.gz") for name in written)
    back = export.read_export_folder(spark, path, export.export_schema(rows.schema)).select(*rows.columns)
    assert back.exceptAll(rows).isEmpty() and back.count() == 40


def test_csv_files_are_cut(spark, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_CSV_FILE", 10)
    path, rows = run_folder(spark, "test-cut"), trips(spark, 25).coalesce(1)
    files.append_csv(rows, path)
    assert len(list(Path(path).glob("part-*"))) == 3
    back = files.read_csv_folder(spark, path, rows.schema)
    assert back.count() == 25 and back.exceptAll(rows).isEmpty()


def test_files_without_rows_are_found_from_few_rows(spark):
    listed = spark.createDataFrame([("a",), ("b",), ("b",)], f"{SOURCE_FILE} string")
    empty = loads.without_rows(listed, trips(spark, 30))
    assert [r[0] for r in empty.collect()] == ["b", "b"]
    assert "Aggregate" in empty._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(("files_per_batch", "batches"), [(None, 1), (1, 3)])
def test_small_files_share_a_batch(spark, files_per_batch, batches):
    root = run_folder(spark, "test-batches")
    for i in range(3):
        trips(spark, 5, fare_amount=float(i)).coalesce(1).write.parquet(f"{root}/in/{i}")
    query = streams.stream_dedup(spark, f"{root}/in", f"{root}/out", f"{root}/chk", files_per_batch)
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == batches
    assert spark.read.parquet(f"{root}/out").count() == 15


@pytest.mark.parametrize("job", [streams.stream_daily_summary, streams.stream_zone_hourly_counts])
def test_small_files_share_an_update(spark, job):
    root = run_folder(spark, "test-updates")
    for i in range(3):
        trips(spark, 5, fare_amount=float(i), total_amount=1.0).coalesce(1).write.parquet(f"{root}/in/{i}")
    query = job(spark, f"{root}/in", f"{root}/out", f"{root}/chk")
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    assert [r.total_revenue for r in streams.read_upserted(spark, f"{root}/out").collect()] == [3.0] * 5


def tasks_of_largest_shuffle(df):
    """The most partitions of any shuffle in the plan."""
    return max(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", df._jdf.queryExecution().executedPlan().toString()))


def test_repeated_trips_are_counted_in_tasks_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = trips(spark, 100, fare_amount=0.0).union(trips(spark, 40, fare_amount=-0.0)).union(trips(spark, 20))
    report = duplicate_trip_report(rows)
    assert tasks_of_largest_shuffle(report) == 17
    assert [tuple(r) for r in report.collect()] == [("a", 160, 120, 40)]


def test_trips_of_a_route_are_compared_in_tasks_of_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = trips(spark, 100, PULocationID=1, DOLocationID=2, fare_amount=1.0)
    rows = rows.union(rows).union(trips(spark, 40, PULocationID=1, DOLocationID=2, fare_amount=2.0)).union(trips(spark, 9))
    report = shareable_trips_by_route(rows)
    assert tasks_of_largest_shuffle(report) == 25
    assert [tuple(r) for r in report.collect()] == [(1, 2, 140, 40)]
