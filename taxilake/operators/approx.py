"""Approximate statistics: distinct counts, quantiles and frequent pairs.

All are mergeable aggregates: every task builds a sketch of its rows and only the
sketches are shuffled, so a zone or day holding a third of the trips costs a sketch
merge, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.time import pickup_date, trip_minutes, year_month
from taxilake.schemas import DROPOFF, PICKUP

# Relative standard deviation of the distinct-count sketch; the error stays well
# inside 5% at this setting.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


def zone_pair(pu: str = "PULocationID", do: str = "DOLocationID") -> F.Column:
    """An exact 64-bit code of an ordered pair of zone ids; NULL if either is NULL."""
    code = F.shiftleft(F.col(pu).cast("bigint"), 32) + (F.col(do).cast("bigint") + F.lit(2**31))
    return F.when(F.col(pu).isNotNull() & F.col(do).isNotNull(), code)


def approx_distinct_journeys_daily(trips: DataFrame, method: str = "exact", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: trips and the number of distinct ordered (pickup zone,
    drop-off zone) pairs.

    ``method="exact"`` (the default) counts in two groupings: trips per (day, pair),
    pre-aggregated in every task, then pairs per day. Pairs per day are bounded by
    the square of the zone count, so the shuffle stays bounded and the count has no
    error. ``method="sketch"`` keeps a HyperLogLog sketch per day instead (relative
    standard deviation ``rsd``), for key domains without such a bound.
    """
    rows = trips.where(F.col(PICKUP).isNotNull())
    if method == "sketch":
        return rows.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(zone_pair(), rsd).alias("distinct_journeys"),
        )
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    per_pair = rows.groupBy(pickup_date(PICKUP).alias("pickup_date"), zone_pair().alias("_pair")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_pair.groupBy("pickup_date").agg(
        F.sum("_n").cast("bigint").alias("trips"), F.count("_pair").alias("distinct_journeys")
    )


def approx_fare_quantiles_monthly(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup month: exact fare count and the estimated 0.5, 0.9 and 0.99 fare
    quantiles, each a fare present in the month."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy(year_month(PICKUP).alias("year_month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return grouped.select(
        "year_month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_duration_percentiles_by_zone(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup zone (NULL a zone of its own): exact trip count and the estimated
    median and 95th percentile of whole trip minutes."""
    rows = trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()).select(
        "PULocationID", trip_minutes(PICKUP, DROPOFF).alias("_mins")
    )
    grouped = rows.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_mins", [0.5, 0.95], accuracy).alias("_q")
    )
    return grouped.select(
        "PULocationID",
        "n",
        F.col("_q")[0].cast("bigint").alias("median_mins"),
        F.col("_q")[1].cast("bigint").alias("p95_mins"),
    )


def top_zone_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent ordered zone pairs with their trip counts.

    Pairs are bounded by the square of the zone count, not by the trips, so the
    counts are exact: each task pre-aggregates its pairs, the shuffle carries at most
    one row per pair and task, and a bounded top-k picks the winners. Ties go to the
    smaller ids.
    """
    pairs = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    counted = pairs.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    return counted.orderBy(F.col("est_trips").desc(), "PULocationID", "DOLocationID").limit(k)
