"""Estimated quantiles stay within their rank error, and models beat their baselines."""

import numpy as np
import pytest

from taxilake.operators import approx
from taxilake.plans import trips as queries
from taxilake.sources.trips import read_landed_trips


def is_quantile(values: np.ndarray, found: float, q: float) -> bool:
    """Whether ``found`` is one of the sorted ``values`` with a rank within 1% of ``q``."""
    low, high = np.searchsorted(values, found, "left"), np.searchsorted(values, found, "right")
    n = len(values)
    return low < high and low - 0.01 * n <= q * n <= high + 0.01 * n


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return read_landed_trips(spark, sf0001)


def test_fare_quantiles_have_the_right_rank(rows):
    fares = rows.selectExpr("date_format(tpep_pickup_datetime, 'yyyy-MM') AS month", "fare_amount").dropna().toPandas()
    found = approx.approx_fare_quantiles_monthly(rows).collect()
    assert {r.year_month for r in found} == set(fares.month)
    for r in found:
        own = np.sort(fares.fare_amount[fares.month == r.year_month].to_numpy())
        assert r.n == len(own)
        assert is_quantile(own, r.p50, 0.5) and is_quantile(own, r.p90, 0.9) and is_quantile(own, r.p99, 0.99)


def test_duration_percentiles_have_the_right_rank(rows):
    times = rows.select("PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime").collect()
    by_zone = {}
    for zone, start, end in times:
        if start is not None and end is not None:
            by_zone.setdefault(zone, []).append(int((end - start).total_seconds() / 60))
    found = approx.approx_duration_percentiles_by_zone(rows).collect()
    assert {r.PULocationID for r in found} == by_zone.keys()
    for r in found:
        own = np.sort(by_zone[r.PULocationID])
        assert r.n == len(own) and is_quantile(own, r.median_mins, 0.5) and is_quantile(own, r.p95_mins, 0.95)


@pytest.mark.parametrize("query, share", [(queries.fare_amount_regression_query, 0.5), (queries.trip_duration_regression_query, 0.8)])
def test_models_beat_the_median(spark, sf001, query, share):
    (row,) = query(spark, sf001).collect()
    assert row.test_rows > 0 and row.mae <= share * row.baseline_mae
