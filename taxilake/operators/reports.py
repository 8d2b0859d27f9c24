"""Reports over trips and layers.

Each report groups first and joins or ranks the grouped rows afterwards, so joins and
windows see at most one row per group (zone, day, month, vendor), never the trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.codes import PAYMENT_LABELS_MONTHLY, UNKNOWN, VENDOR_LABELS
from taxilake.functions.decode import decode_code
from taxilake.functions.exact import cents, exact_sum
from taxilake.functions.time import hour_start, ntz, pickup_date, to_date_value, year_month
from taxilake.schemas import PICKUP

# ---------------------------------------------------------------- load checks


def monthly_row_counts(rows: DataFrame, ts_col: str = PICKUP) -> DataFrame:
    """Rows per pickup ``yyyy-MM``, ascending with the NULL month first."""
    return (
        rows.groupBy(year_month(ts_col).alias("year_month"))
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def monthly_counts_gold(gold: DataFrame) -> DataFrame:
    """Daily gold trip counts rolled up to months, ascending."""
    return (
        gold.groupBy(year_month("pickup_date").alias("year_month"))
        .agg(F.sum("total_trips").cast("bigint").alias("total_records"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def monthly_counts_export(export: DataFrame) -> DataFrame:
    """Export records per stored ``year_month`` partition, ascending."""
    return (
        export.groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def daily_series(gold: DataFrame) -> DataFrame:
    """The data behind the trips-and-revenue-per-day chart."""
    return gold.select("pickup_date", "total_trips", "total_revenue")


# ---------------------------------------------------------------- vendors


def revenue_by_vendor(enriched: DataFrame) -> DataFrame:
    """Revenue per vendor label, exact to the cent."""
    return enriched.groupBy("vendor").agg(exact_sum("total_amount").alias("revenue"))


def max_vendor_revenue(enriched: DataFrame) -> DataFrame:
    """The largest per-vendor revenue, one row, without the vendor."""
    return revenue_by_vendor(enriched).agg(F.max("revenue").alias("max_revenue"))


def top_vendor_revenue(enriched: DataFrame) -> DataFrame:
    """The vendor with the largest revenue, ties to the first label in binary order."""
    return (
        revenue_by_vendor(enriched)
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("vendor").asc_nulls_last())
        .limit(1)
    )


def vendor_label(code_col: str = "VendorID"):
    return decode_code(code_col, VENDOR_LABELS, UNKNOWN)


def monthly_vendor_share(trips: DataFrame) -> DataFrame:
    """Trips, revenue and share of the month's trips per vendor label and month."""
    grouped = trips.where(F.col(PICKUP).isNotNull()).groupBy(
        year_month(PICKUP).alias("year_month"), vendor_label().alias("vendor")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    month_total = F.sum("trips").over(Window.partitionBy("year_month"))
    return grouped.withColumn("trip_share", F.col("trips") / month_total)


def month_over_month_trips(trips: DataFrame) -> DataFrame:
    """Monthly trips per vendor label with the previous calendar month's trips and
    the percentage change; NULL when that month has no trips."""
    monthly = trips.where(F.col(PICKUP).isNotNull()).groupBy(
        vendor_label().alias("vendor"), year_month(PICKUP).alias("year_month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    previous = monthly.select(
        F.col("vendor").alias("_vendor"),
        F.date_format(
            F.add_months(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))), 1), "yyyy-MM"
        ).alias("_following"),
        F.col("trips").alias("prev_trips"),
    )
    joined = monthly.join(
        previous,
        (monthly["vendor"] == previous["_vendor"]) & (monthly["year_month"] == previous["_following"]),
        "left",
    )
    return joined.select(
        "vendor",
        "year_month",
        "trips",
        "prev_trips",
        (F.lit(100.0) * (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")).alias("change_pct"),
    )


# ---------------------------------------------------------------- payments


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Trips, charged amounts and tips per payment label and month, with the share
    of the month's trips."""
    grouped = trips.where(F.col(PICKUP).isNotNull()).groupBy(
        year_month(PICKUP).alias("year_month"),
        decode_code("payment_type", PAYMENT_LABELS_MONTHLY, UNKNOWN).alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
    )
    month_total = F.sum("trips").over(Window.partitionBy("year_month"))
    return grouped.withColumn("trip_share", F.col("trips") / month_total)


# ---------------------------------------------------------------- zones


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone and clock hour; a NULL zone is a group."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", hour_start(PICKUP).alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue"))
    )


def airport_zone_ids(zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Ids whose service area is exactly ``service_zone``."""
    return zones.where(F.col("service_zone") == F.lit(service_zone)).select(
        F.col("location_id").alias("PULocationID")
    ).distinct()


def airport_pickup_summary(trips: DataFrame, airport_ids: DataFrame) -> DataFrame:
    """Daily trips, airport fees, mean fare and mean distance of airport pickups."""
    picked = trips.where(F.col(PICKUP).isNotNull()).join(
        airport_ids, "PULocationID", "left_semi"
    )
    return picked.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("Airport_fee").alias("airport_fee_total"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_revenue_rank_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone of a lookup with its pickups and revenue, ranked by revenue within
    its borough (ties share a rank, the next rank skips)."""
    per_zone = trips.groupBy(F.col("PULocationID").alias("location_id")).agg(
        F.count(F.lit(1)).alias("_trips"), exact_sum("total_amount").alias("_revenue")
    ).where(F.col("location_id").isNotNull())
    joined = zones.select("borough", "location_id", "zone").join(per_zone, "location_id", "left")
    ranked = joined.select(
        "borough",
        "location_id",
        "zone",
        F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"),
    )
    order = Window.partitionBy("borough").orderBy(F.col("revenue").desc())
    return ranked.withColumn("revenue_rank", F.rank().over(order).cast("int"))


def top_pickup_boroughs(journeys: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup boroughs with the most trips; NULL is a group; ties go to the
    borough first in order, NULL last. ``journeys`` counts trips in ``trips``."""
    return (
        journeys.groupBy("pu_borough")
        .agg(F.sum("trips").alias("pick_ups"))
        .orderBy(F.col("pick_ups").desc(), F.col("pu_borough").asc_nulls_last())
        .limit(k)
    )


def top_borough_journeys(journeys: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent directed borough-to-borough journeys. ``journeys`` counts
    trips in ``trips``."""
    return (
        journeys.groupBy("pu_borough", "do_borough")
        .agg(F.sum("trips").alias("total_trips"))
        .orderBy(
            F.col("total_trips").desc(),
            F.col("pu_borough").asc_nulls_last(),
            F.col("do_borough").asc_nulls_last(),
        )
        .limit(k)
    )


# ---------------------------------------------------------------- time series


def rolling_7day_revenue(
    spark: SparkSession, trips: DataFrame, first_day=dt.date(2025, 5, 1), last_day=dt.date(2025, 10, 31)
) -> DataFrame:
    """Daily trips and revenue for every date of a range, gap days included, with
    totals over each date and the six before it inside the range.

    Each day's totals are spread to the seven dates they count toward and summed
    there, a grouping rather than an ordered window, so no task holds the whole
    series.
    """
    first, last = to_date_value(first_day), to_date_value(last_day)
    n_days = (last - first).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("pickup_date")
    )
    in_range = trips.where(
        (F.col(PICKUP) >= ntz(first)) & (F.col(PICKUP) < ntz(last + dt.timedelta(days=1)))
    )
    daily = in_range.groupBy(pickup_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("total_amount").alias("_revenue")
    )
    per_day = days.join(daily, "pickup_date", "left").select(
        "pickup_date",
        F.coalesce(F.col("_trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"),
    )
    spread = per_day.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add(F.col("pickup_date"), 6))).alias("_day"),
        "trips",
        "revenue",
    ).where(F.col("_day") <= F.lit(last))
    rolling = spread.groupBy(F.col("_day").alias("pickup_date")).agg(
        F.sum("trips").cast("bigint").alias("trips_7d"), F.sum("revenue").alias("revenue_7d")
    )
    return per_day.join(rolling, "pickup_date").select(
        "pickup_date", "trips", "revenue", "trips_7d", "revenue_7d"
    )


def revenue_subtotals(enriched: DataFrame, dimensions: tuple[str, ...] = ("vendor", "pu_borough", "payment_type", "year_month")) -> DataFrame:
    """Trips and revenue for every subset of ``dimensions``, from all of them to none.

    ``grouped_by`` names the subset, which tells a NULL in the data from a subtotal. Trips are summed once by all
    dimensions; the subtotals come from those few rows.
    """
    trips = enriched.withColumn("year_month", year_month(PICKUP))
    finest = trips.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("trips"), F.sum(cents("total_amount")).alias("cents"))
    names = F.array_compact(F.array(*(F.when(F.grouping(c) == 0, c) for c in dimensions)))
    totals = finest.cube(*dimensions).agg(
        F.array_join(names, ",").alias("grouped_by"), F.sum("trips").alias("trips"), (F.sum("cents") / 100).alias("total_revenue")
    )
    return totals.select("grouped_by", *dimensions, "trips", "total_revenue")
