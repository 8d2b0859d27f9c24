"""The record of loaded files, and the repair of loads."""

import datetime as dt
from collections import Counter

from taxilake.plans import layers as L
from taxilake.plans import loads
from taxilake.schemas import LANDED_TRIP_SCHEMA, PICKUP, PROCESSED, SOURCE_FILE
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse

DAYS = [dt.datetime(2026, 1, k, tzinfo=dt.timezone.utc) for k in range(1, 9)]


def trips(spark, files):
    """Rows of files: {name: [pickup month or None, ...]}."""
    rows = []
    for name, months in files.items():
        for month in months:
            row = dict.fromkeys(LANDED_TRIP_SCHEMA.names) | {SOURCE_FILE: name, PICKUP: month and dt.datetime(2025, month, 3)}
            rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)


def listing(spark, files):
    return spark.createDataFrame([(name, day, 10) for name, day in files.items()], "path string, modification_time timestamp, length long")


def pipeline(spark):
    root = run_folder(spark, "test-loads")
    return L.Pipeline(Lakehouse(spark, root), f"{root}/export")


def test_files_without_rows_are_new_once(spark):
    p, rows = pipeline(spark), trips(spark, {"a.parquet": [5, 6], "b.parquet": [None]})
    files = listing(spark, dict.fromkeys(["a.parquet", "b.parquet", "empty.parquet"], DAYS[0]))
    assert loads.ingest_new_files(p, rows, files, DAYS[1])[1]
    assert not loads.ingest_new_files(p, rows, files, DAYS[2])[1]
    assert p.read(L.BRONZE).count() == 3
    only_empty = listing(spark, {"other.parquet": DAYS[0]})
    assert [loads.ingest_new_files(p, rows, only_empty, DAYS[2])[1] for _ in range(2)] == [True, False]


def test_record_follows_every_writer_and_reads_new_files_only(spark, monkeypatch):
    p = pipeline(spark)
    held = lambda: {(r[SOURCE_FILE], r.rows) for r in loads.recorded_loads(p).collect()}
    assert held() == set()
    L.backfill_bronze(p, trips(spark, {"a": [5, 5, 6]}), DAYS[0])
    assert held() == {("a", 3)}
    p.lake.append(L.cleanse.stamp_processed_time(trips(spark, {"b": [6]}), DAYS[1]), *L.BRONZE)
    assert held() == {("a", 3), ("b", 1)}
    recorded = []
    monkeypatch.setattr(loads, "append_parquet", lambda rows, path: recorded.append(path))
    assert held() == {("a", 3), ("b", 1)} and not recorded
    monkeypatch.undo()
    L.purge_from_date(p, dt.date(2025, 6, 1))
    assert held() == {("a", 2)}


def test_repair_leaves_each_landed_file_once(spark):
    p = pipeline(spark)
    files = {"kept": [5], "twice": [5, None, 7], "gone": [6], "republished": [8, None], "missing": [5, 9], "now-empty": [10]}
    files = {f"{name}.parquet": months for name, months in files.items()}
    loaded = lambda names, day: p.lake.append(L.cleanse.stamp_processed_time(trips(spark, {n: files[n] for n in names}), day), *L.BRONZE)
    loaded([n for n in files if n != "missing.parquet"], DAYS[1])
    loaded(["twice.parquet", "gone.parquet"], DAYS[2])
    loads.note_empty_loads(p, spark.createDataFrame([("empty.parquet", DAYS[1]), ("empty.parquet", DAYS[2])], f"{SOURCE_FILE} string, {PROCESSED} timestamp"))
    landed = {n: DAYS[0] for n in [*files, "empty.parquet"] if n != "gone.parquet"} | {"republished.parquet": DAYS[4], "now-empty.parquet": DAYS[4]}
    now = trips(spark, files | {"republished.parquet": [8, 8, 11], "now-empty.parquet": []})
    report = {r[0].removesuffix(".parquet"): tuple(r)[1:] for r in loads.repair_loads(p, now, listing(spark, landed), DAYS[5]).collect()}
    assert report == {
        "kept": (1, "keep", 1, 1), "twice": (2, "drop copies", 6, 3), "gone": (2, "gone", 2, 2), "republished": (1, "reload", 2, 3),
        "missing": (0, "load", 0, 2), "now-empty": (1, "reload", 1, 0), "empty": (2, "drop copies", 0, 0),
    }
    held = Counter((r[SOURCE_FILE].removesuffix(".parquet"), r[PROCESSED].day) for r in p.read(L.BRONZE).collect())
    assert held == {("kept", 2): 1, ("twice", 3): 3, ("gone", 2): 1, ("gone", 3): 1, ("republished", 6): 3, ("missing", 6): 2}
    again = loads.repair_loads(p, now, listing(spark, landed), DAYS[6]).collect()
    assert {r.action for r in again} == {"gone", "keep"} and all(r.rows_before == r.rows_after for r in again)
