"""Worked examples of the trip reports and of the CSV folder."""

import datetime as dt

import pytest

from taxilake.operators.quality import daily_volume_alerts, trip_speed_outliers
from taxilake.operators.trip_patterns import peak_trips_under_way, shareable_trips_by_route, zone_pair_fare_per_mile
from taxilake.sinks.files import append_csv, read_csv_folder
from taxilake.sources.zones import NULL_MARKER

TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
NIGHT = dt.datetime(2025, 6, 1)


def after(minutes: float) -> dt.datetime:
    return NIGHT + dt.timedelta(minutes=minutes)


def test_trips_past_midnight_count_on_both_dates(spark):
    # The last trip ends at midnight sharp, so it counts on its first date only.
    trips = [(after(1430), after(1450)), (after(1435), after(1445)), (after(1445), after(1460)), (after(60), after(0))]
    rows = peak_trips_under_way(spark.createDataFrame([*trips, (after(1439), after(1440))], TIMES)).collect()
    assert sorted(map(tuple, rows)) == [(NIGHT.date(), 3, after(1439)), (after(1440).date(), 2, after(1440))]


@pytest.mark.parametrize("fares, median", [([(10, 2), (12, 4), (30, 5)], 5.0), ([(10, 2), (12, 4)], 4.0), ([(3, 1)] * 4, 3.0)])
def test_median_is_exact(spark, fares, median):
    rows = [(None, 2, NIGHT, float(fare), float(miles)) for fare, miles in fares]
    schema = "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, fare_amount double, trip_distance double"
    assert [tuple(r) for r in zone_pair_fare_per_mile(spark.createDataFrame(rows, schema)).collect()] == [
        (None, 2, "2025-06", len(fares), median)
    ]


def test_speed_needs_time_and_distance(spark):
    cases = [(1, 2.0), (0, 0.0), (0, 1.0), (60, 5.0), (None, 9.0), (5, None)]
    rows = [("f", 1, NIGHT, None if m is None else after(m), 1, 2, miles) for m, miles in cases]
    schema = f"source_file string, VendorID int, {TIMES}, PULocationID int, DOLocationID int, trip_distance double"
    found = trip_speed_outliers(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.trip_distance, r.speed_mph, r.file_trips, r.file_outliers) for r in found) == [(1.0, None, 6, 2), (2.0, pytest.approx(120.0), 6, 2)]


def test_csv_folder_keeps_every_value(spark, tmp_path):
    texts = [None, "", " padded ", 'a "quoted", one', "two\nlines", "back\\slash", "é"]
    rows = spark.createDataFrame([(i, text, after(i / 7), i / 3) for i, text in enumerate(texts)], "n int, text string, at timestamp_ntz, x double")
    for _ in range(2):
        append_csv(rows, str(tmp_path / "out"), null_value=NULL_MARKER)
    back = read_csv_folder(spark, str(tmp_path / "out"), rows.schema, NULL_MARKER).collect()
    assert sorted(back, key=lambda r: r.n) == [r for r in rows.collect() for _ in range(2)]


@pytest.mark.parametrize("pickups, shared", [([0, 4, 8, 20], 1), ([0, 4, 8, 12, 20], 2), ([1438, 1442], 1), ([1430, 1436, 1442], 0), ([1435, 1440, 2880], 1), ([3, 3, 3], 1)])
def test_neighbours_within_five_minutes_share_a_cab(spark, pickups, shared):
    rows = [(1, 2, after(m), i) for i, m in enumerate(pickups)]
    trips = spark.createDataFrame([*rows, rows[0]], "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, n int")
    assert [tuple(r) for r in shareable_trips_by_route(trips).collect()] == [(1, 2, len(pickups), shared)]


@pytest.mark.parametrize("trips, alert", [(5, "low"), (22, None), (23, "high")])
def test_days_are_compared_with_their_weekday(spark, trips, alert):
    counts = {0: 14, 7: 0, 14: 12, 21: 10, 28: trips}
    rows = [(None, after(1440 * day + 60)) for day, n in counts.items() for _ in range(n)]
    found = daily_volume_alerts(spark.createDataFrame(rows, "VendorID int, tpep_pickup_datetime timestamp_ntz"), NIGHT.date(), after(1440 * 30).date())
    days = {r.pickup_date: r for r in found.collect()}
    assert len(days) == 30
    assert days[after(1440 * 28).date()][2:] == (trips, 11.0, alert)
    assert days[after(1440 * 27).date()][2:] == (0, None, None)
