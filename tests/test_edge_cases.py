"""Edge cases on small hand-built rows: date windows, minutes, rounding, the type-2
dimension, purges, ingestion, CSV fidelity and the shape of the physical plans."""

import contextlib
import datetime as dt
import io
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from taxilake.codes import BACKFILL
from taxilake.functions.decode import decode_trip_codes
from taxilake.functions.exact import round_half_away_div
from taxilake.operators import cleanse, dimension as dim, enrich, quality, summary
from taxilake.plans import layers as L
from taxilake.plans import loads
from taxilake.schemas import LANDED_TRIP_SCHEMA, ZONE_DIMENSION_SCHEMA
from taxilake.session import run_folder
from taxilake.sinks.layers import Lakehouse
from taxilake.sources.zones import read_zone_csv, write_zone_csv

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
T1 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def trip(pickup, dropoff, **kw):
    row = {f.name: None for f in LANDED_TRIP_SCHEMA.fields}
    row.update(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, source_file="landing/trips/2025-06/a.parquet")
    row.update(kw)
    return tuple(row[f.name] for f in LANDED_TRIP_SCHEMA.fields)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


# The eight boundary trips: pickup, drop-off, kept by the window, listed by the audit,
# months of the monthly selection (May to October), whole minutes.
BOUNDARY = [
    ("2025-06-01 00:00:00", "2025-06-01 00:10:00", True, False, {6}, 10),
    ("2025-06-15 10:00:50", "2025-06-15 10:01:10", True, False, {6}, 0),
    ("2025-06-30 23:50:00", "2025-07-01 00:10:00", True, False, set(), 20),
    ("2025-07-01 00:00:30", "2025-06-30 23:59:00", True, False, {6, 7}, -1),
    ("2025-04-30 23:59:59", "2025-05-01 00:05:00", False, True, set(), 5),
    ("2025-10-31 23:50:00", "2025-11-01 00:00:00", False, True, set(), 10),
    (None, "2025-06-10 12:00:00", False, False, set(), None),
    ("2025-06-10 12:00:00", None, False, False, set(), None),
]


@pytest.fixture(scope="module")
def boundary(spark):
    rows = [trip(ts(p), ts(d), fare_amount=float(i)) for i, (p, d, *_rest) in enumerate(BOUNDARY)]
    return spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)


def _ids(df):
    return {int(r.fare_amount) for r in df.select("fare_amount").collect()}


def test_window_and_audit(boundary):
    assert _ids(cleanse.filter_trip_range(boundary)) == {i for i, b in enumerate(BOUNDARY) if b[2]}
    assert _ids(cleanse.audit_out_of_range(boundary)) == {i for i, b in enumerate(BOUNDARY) if b[3]}


def test_monthly_selection(boundary):
    for month in range(5, 11):
        got = _ids(cleanse.filter_trip_month(boundary, dt.date(2025, month, 1)))
        assert got == {i for i, b in enumerate(BOUNDARY) if month in b[4]}, month


def test_pickup_month_partitions_every_pickup(boundary):
    months = [dt.date(2025, m, 1) for m in range(4, 12)]
    seen = [i for m in months for i in _ids(cleanse.filter_pickup_month(boundary, m))]
    assert sorted(seen) == sorted(i for i, b in enumerate(BOUNDARY) if b[0] is not None)


def test_minutes_truncate_toward_zero(boundary):
    got = {int(r.fare_amount): r.trip_duration_mins for r in enrich.add_trip_duration(boundary).collect()}
    assert got == {i: b[5] for i, b in enumerate(BOUNDARY)}
    assert enrich.add_trip_duration(boundary).columns.index("trip_duration_mins") == 3


def test_rounded_daily_summary_example(spark):
    rows = [
        trip(ts("2025-06-01 10:00:00"), ts("2025-06-01 10:10:00"), passenger_count=1, trip_distance=1.0,
             fare_amount=10.0, total_amount=12.5),
        trip(ts("2025-06-01 11:00:00"), ts("2025-06-01 11:10:00"), passenger_count=2, trip_distance=2.5,
             fare_amount=20.0, total_amount=24.25),
        trip(ts("2025-06-01 12:00:00"), ts("2025-06-01 12:10:00"), passenger_count=None, trip_distance=0.0,
             fare_amount=-5.0, total_amount=-5.0),
    ]
    got = summary.daily_summary_rounded(spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)).collect()
    assert [tuple(r)[1:] for r in got] == [(3, 1.5, 1.2, 8.33, 20.0, -5.0, 31.75)]


def test_round_half_away_from_zero(spark):
    pairs = [(5, 2), (-5, 2), (7, 2), (-7, 2), (1, 3), (-2, 3), (0, 4), (9, 0)]
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = [r[0] for r in df.select(round_half_away_div(F.col("num"), F.col("den"))).collect()]
    assert got == [3, -3, 4, -4, 0, -1, 0, None]


def test_codes_compare_as_numbers(spark):
    df = spark.createDataFrame([(1.0, 5.0, 3.0), (6.0, 9.0, None)], "VendorID double, RatecodeID double, payment_type double")
    got = decode_trip_codes(df, BACKFILL).collect()
    assert tuple(got[0]) == ("Creative Mobile Technologies, LLC", "Negotiated Rate", "No Charge")
    assert tuple(got[1]) == ("Myle Technologies Inc", "Unknown", None)


# ---------------------------------------------------------------- type-2 dimension


def zones(spark, rows):
    return spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string")


def base_zones(spark):
    rows = [(i, f"B{i % 3}", f"Z{i}", None if i % 4 == 3 else "Yellow Zone") for i in range(25)]
    return zones(spark, rows)


def seeded(spark):
    return dim.seed_versions(base_zones(spark), T0)


def apply(dimension, snapshot, null_safe=False):
    return dim.apply_snapshot(dimension, snapshot, T1, null_safe=null_safe)


def edit(spark, changes=None, drop=(), add=()):
    rows = [tuple(r) for r in base_zones(spark).collect() if r.location_id not in drop]
    rows = [(r[0],) + tuple((changes or {}).get(r[0], {}).get(c, v) for c, v in zip(("borough", "zone", "service_zone"), r[1:])) for r in rows]
    return zones(spark, rows + list(add))


NEW_ZONE = (999, "New Borough", "New Zone", "New Service Zone")


@pytest.mark.parametrize(
    "case, rows, rows_null_safe",
    [
        ("unchanged", 25, 25),
        ("demo", 27, 27),
        ("only_new_key", 25, 26),
        ("null_to_value", 25, 26),
        ("borough_change_with_null", 26, 26),
        ("missing_key", 25, 25),
    ],
)
def test_type2_scenarios(spark, case, rows, rows_null_safe):
    snapshot = {
        "unchanged": lambda: edit(spark),
        "demo": lambda: edit(spark, {1: {"borough": "NEWARK AIRPORT"}}, add=[NEW_ZONE]),
        "only_new_key": lambda: edit(spark, add=[NEW_ZONE]),
        "null_to_value": lambda: edit(spark, {3: {"service_zone": "Boro Zone"}}),
        "borough_change_with_null": lambda: edit(spark, {3: {"borough": "Elsewhere"}}),
        "missing_key": lambda: edit(spark, drop=(2,)),
    }[case]()
    assert apply(seeded(spark), snapshot).count() == rows
    assert apply(seeded(spark), snapshot, null_safe=True).count() == rows_null_safe
    once = apply(seeded(spark), snapshot, null_safe=True).cache()
    twice = apply(once, snapshot, null_safe=True)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    open_rows = twice.where("end_date IS NULL").groupBy("location_id").count().where("count > 1")
    assert open_rows.count() == 0


def test_demo_closes_and_reopens_key_one(spark):
    snapshot = edit(spark, {1: {"borough": "NEWARK AIRPORT"}}, add=[NEW_ZONE])
    rows = {(r.location_id, r.borough, r.end_date is None) for r in apply(seeded(spark), snapshot).collect()}
    assert (1, "B1", False) in rows and (1, "NEWARK AIRPORT", True) in rows and (999, "New Borough", True) in rows


def test_snapshot_with_null_or_repeated_key_is_rejected(spark):
    for bad in (edit(spark, add=[(None, "X", "Y", "Z")]), edit(spark, add=[(4, "X", "Y", "Z")])):
        with pytest.raises(dim.SnapshotRejected):
            apply(seeded(spark), bad)


def test_empty_dimension_takes_every_row(spark):
    empty = spark.createDataFrame([], ZONE_DIMENSION_SCHEMA)
    assert apply(empty, edit(spark)).count() == 25


def test_joins_follow_every_version(spark):
    """After the demo, a trip from zone 1 to 2 gives 2 rows, 1 to 1 gives 4, and an
    unknown or NULL zone gives one row with NULL names; open versions give one row."""
    demo = apply(seeded(spark), edit(spark, {1: {"borough": "NEWARK AIRPORT"}}, add=[NEW_ZONE]))
    trips = spark.createDataFrame([(1, 2, "a"), (1, 1, "b"), (27, None, "c")], "PULocationID int, DOLocationID int, k string")
    got = enrich.attach_zone_names(trips, demo, "PULocationID", "DOLocationID").groupBy("k").count()
    assert {r.k: r["count"] for r in got.collect()} == {"a": 2, "b": 4, "c": 1}
    current = enrich.attach_current_zone_names(trips, demo).groupBy("k").count()
    assert {r.k: r["count"] for r in current.collect()} == {"a": 1, "b": 1, "c": 1}


def test_as_of_join_picks_the_valid_version(spark):
    demo = apply(seeded(spark), edit(spark, {1: {"borough": "NEWARK AIRPORT"}}, add=[NEW_ZONE]))
    trips = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1)), (1, 1, dt.datetime(2025, 7, 1)), (1, 1, None)],
        "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz",
    )
    got = [r.pu_borough for r in enrich.attach_zone_names_as_of(trips, demo).orderBy(F.col("tpep_pickup_datetime").asc_nulls_last()).collect()]
    assert got == ["B1", "NEWARK AIRPORT", None]


def test_integrity_sweep_matches_pairwise(spark):
    rng = random.Random(3)
    rows = []
    for key in range(40):
        for _ in range(rng.randint(1, 4)):
            start = rng.randint(0, 20)
            end = None if rng.random() < 0.3 else rng.randint(0, 25)
            rows.append((key, dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=start),
                         None if end is None else dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=end)))
    df = spark.createDataFrame(
        [(k, "b", "z", "s", s, e) for k, s, e in rows], ZONE_DIMENSION_SCHEMA
    )
    got = {(r.location_id, r.issue): r.rows for r in quality.zone_dimension_integrity(df).collect()}
    expected = {}
    far = dt.datetime(9999, 1, 1, tzinfo=UTC)
    for key in range(40):
        mine = [(s, e) for k, s, e in rows if k == key]
        opened = sum(e is None for _, e in mine)
        if opened == 0:
            expected[(key, "no_open_version")] = len(mine)
        if opened >= 2:
            expected[(key, "several_open_versions")] = opened
        backwards = sum(e is not None and e <= s for s, e in mine)
        if backwards:
            expected[(key, "ends_before_start")] = backwards
        spans = [(s, e or far) for s, e in mine]
        hits = sum(
            any(j != i and a[0] < a[1] and b[0] < b[1] and a[0] < b[1] and b[0] < a[1] for j, b in enumerate(spans))
            for i, a in enumerate(spans)
        )
        if hits:
            expected[(key, "overlapping_versions")] = hits
    assert got == expected


# ---------------------------------------------------------------- layers


def test_mid_month_purge_is_exact(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-purge"))
    p = L.Pipeline(lake, lake.root + "/export")
    rows = [trip(ts(f"2025-{m:02d}-{d:02d} 08:00:00"), ts(f"2025-{m:02d}-{d:02d} 08:30:00"), fare_amount=float(m * 100 + d))
            for m in (5, 6, 7) for d in (1, 14, 15, 16, 28)]
    rows.append(trip(None, ts("2025-06-20 08:00:00"), fare_amount=-1.0))
    L.backfill_bronze(p, spark.createDataFrame(rows, LANDED_TRIP_SCHEMA), T0)
    L.purge_from_date(p, dt.date(2025, 6, 15))
    kept = sorted(r.fare_amount for r in p.read(L.BRONZE).collect())
    assert kept == sorted([-1.0] + [float(m * 100 + d) for m in (5,) for d in (1, 14, 15, 16, 28)] + [601.0, 614.0])


def test_second_ingest_appends_nothing(spark):
    lake = Lakehouse(spark, run_folder(spark, "test-ingest"))
    p = L.Pipeline(lake, lake.root + "/export")
    rows = [trip(ts("2025-06-01 08:00:00"), ts("2025-06-01 08:10:00"), fare_amount=1.0)]
    trips = spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)
    listing = spark.createDataFrame(
        [("landing/trips/2025-06/a.parquet", 10), ("landing/trips/2025-06/.a.parquet.crc", 1), ("landing/trips/2025-07/b.parquet", 0)],
        "path string, length bigint",
    )
    first, any_new = loads.ingest_new_files(p, trips, listing, T0)
    assert any_new and first.count() == 1
    second, any_new = loads.ingest_new_files(p, trips, listing, T1)
    assert not any_new and second.count() == 0
    assert p.read(L.BRONZE).count() == 1


def test_zone_csv_round_trip_keeps_text(spark):
    # Made-up zone names exercising padding, quotes, commas, line breaks, both
    # Unicode forms, empty text and NULL.
    name = "Café Plaza"
    rows = [
        (1, "  padded  ", 'say "hi", twice', "x" * 300),
        (2, unicodedata.normalize("NFD", name), unicodedata.normalize("NFC", name), "line\nbreak"),
        (3, "", None, "Airports"),
        (None, "junk", "row", None),
    ]
    df = spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string")
    folder = run_folder(spark, "test-csv")
    write_zone_csv(df, folder)
    back = read_zone_csv(spark, folder)
    assert dict(back.dtypes)["LocationID"] == "int"
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


# ---------------------------------------------------------------- plans


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_filters_reach_the_scan(spark, sf0001):
    from taxilake.plans import trips

    plan = _plan(trips.daily_summary_rounded_query(spark, sf0001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-05-01T00:00)" in pushed
    assert "LessThan(tpep_dropoff_datetime,2025-11-01T00:00)" in pushed
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "passenger_count" in read and "store_and_fwd_flag" not in read


def test_zone_join_is_broadcast_and_python_free(spark, sf0001):
    from taxilake.plans import trips

    for query in (trips.join_trip_zones_query, trips.join_trip_zones_as_of_query, trips.backfill_enriched):
        plan = _plan(query(spark, sf0001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_distinct_journeys_exact_and_sketch_agree(spark, sf001):
    from taxilake.operators.approx import approx_distinct_journeys_daily
    from taxilake.sources.trips import read_landed_trips

    trips = read_landed_trips(spark, sf001)
    exact = {r.pickup_date: (r.trips, r.distinct_journeys) for r in approx_distinct_journeys_daily(trips).collect()}
    sketch = {r.pickup_date: (r.trips, r.distinct_journeys) for r in approx_distinct_journeys_daily(trips, "sketch").collect()}
    assert exact.keys() == sketch.keys()
    for day, (n, d) in exact.items():
        assert sketch[day][0] == n
        assert abs(sketch[day][1] - d) <= 0.05 * d


def test_pagerank_matches_power_iteration(spark):
    from taxilake.operators.graph import pagerank

    # A made-up graph: a self-loop, a vertex with no out-edges (4) and one with no
    # in-edges (5).
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (3, 4, 5.0), (5, 1, 1.0), (1, 4, 2.0)]
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame(edges, "src bigint, dst bigint, w double")).collect()}
    ids = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    n = len(ids)
    out = {u: sum(w for a, _, w in edges if a == u) for u in ids}
    rank = {v: 1.0 / n for v in ids}
    for _ in range(2000):
        dangling = sum(rank[u] for u in ids if out[u] == 0)
        rank = {
            v: 0.15 / n + 0.85 * (sum(rank[u] * w / out[u] for u, t, w in edges if t == v) + dangling / n)
            for v in ids
        }
    assert got.keys() == rank.keys()
    assert all(abs(got[v] - rank[v]) < 1e-12 for v in ids)


def test_forecast_covers_every_zone_and_day(spark, sf001):
    from taxilake.plans import trips

    forecast = trips.zone_demand_forecast_query(spark, sf001)
    zones = forecast.select("PULocationID").distinct().count()
    assert forecast.count() == zones * 31
    assert forecast.where("forecast_trips < 0 OR actual_trips < 0").count() == 0
    assert forecast.select(F.min("pickup_date"), F.max("pickup_date")).first() == (dt.date(2025, 10, 1), dt.date(2025, 10, 31))


def test_clusters_assign_every_zone_once(spark, sf001):
    from taxilake.plans import trips

    clusters = trips.zone_demand_clusters_query(spark, sf001)
    rows = clusters.collect()
    assert len(rows) == len({r.location_id for r in rows})
    assert all(0 <= r.cluster < 6 and 0 <= r.peak_hour < 24 and r.trips > 0 for r in rows)
