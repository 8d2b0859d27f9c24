"""Properties of the type-2 update and the daily summary over generated inputs, and
the CSV append round trip."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilake.operators import dimension as dim
from taxilake.operators.summary import daily_summary
from taxilake.schemas import LANDED_TRIP_SCHEMA
from taxilake.session import run_folder
from taxilake.sinks.files import append_csv

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2025, 2, 1, tzinfo=UTC)
T2 = dt.datetime(2025, 3, 1, tzinfo=UTC)

text = st.one_of(st.none(), st.sampled_from(["A", "a", "A ", "B", "Ä", "Ä"]))
snapshot_rows = st.lists(st.tuples(st.integers(0, 12), text, text, text), min_size=1, max_size=12, unique_by=lambda r: r[0])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "location_id int, borough string, zone string, service_zone string"


@SETTINGS
@given(first=snapshot_rows, second=snapshot_rows, null_safe=st.booleans())
def test_update_keeps_one_open_row_and_is_idempotent(spark, first, second, null_safe):
    seeded = dim.seed_versions(spark.createDataFrame(first, SCHEMA), T0)
    snapshot = spark.createDataFrame(second, SCHEMA)
    once = dim.apply_snapshot(seeded, snapshot, T1, null_safe=null_safe).cache()
    open_counts = once.where("end_date IS NULL").groupBy("location_id").count().where("count > 1")
    assert open_counts.count() == 0
    twice = dim.apply_snapshot(once, snapshot, T2, null_safe=null_safe)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert once.count() >= seeded.count()


@SETTINGS
@given(days=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=0, max_size=30))
def test_daily_counts_sum_to_rows(spark, days):
    base = dt.datetime(2025, 6, 1, 12, 0)
    rows = []
    for day in days:
        row = {f.name: None for f in LANDED_TRIP_SCHEMA.fields}
        row["tpep_pickup_datetime"] = None if day is None else base + dt.timedelta(days=day)
        row["source_file"] = "landing/trips/2025-06/x.parquet"
        rows.append(tuple(row[f.name] for f in LANDED_TRIP_SCHEMA.fields))
    got = daily_summary(spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)).collect()
    assert sum(r.total_trips for r in got) == len(days)
    assert len(got) == len(set(days))


def test_csv_append_round_trip(spark):
    rows = [(1, "a, b", 2.5), (2, None, None)]
    df = spark.createDataFrame(rows, "id int, label string, amount double")
    folder = run_folder(spark, "test-csv-append")
    append_csv(df, folder)
    append_csv(df, folder)
    back = spark.read.option("header", "true").schema(df.schema).csv(folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows * 2, key=str)
