"""Queries over the landed trips that write nothing: row operators, joins to the
zone dimension, summaries and reports. Each takes a session and the folder holding
the tables and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.codes import BACKFILL, MONTHLY
from taxilake.functions.decode import decode_trip_codes
from taxilake.functions.exact import exact_sum
from taxilake.functions.time import next_month
from taxilake.operators import approx, cleanse, enrich, graph, quality, reports, sample, summary, trip_patterns
from taxilake.operators.dimension import seed_versions
from taxilake.plans import defaults as d
from taxilake.sources.trips import read_landed_trips
from taxilake.sources.zones import (
    read_snapshots,
    read_zone_history,
    snapshot_as_dimension_input,
    zone_snapshot,
)


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed_trips(spark, folder)


def backfill_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone dimension the backfill seeds: one open row per line of the first
    snapshot."""
    snap = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    return seed_versions(snap, d.LOAD_TIME)


def backfill_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched backfill trips as one lazy plan: window, backfill labels, zone names
    from the first snapshot, trip minutes."""
    cleansed = cleanse.cleanse_backfill(cleanse.stamp_processed_time(_trips(spark, folder), d.LOAD_TIME))
    return enrich.enrich_trips(cleansed, backfill_zones(spark, folder))


def backfill_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched backfill trips summed by vendor and zones: ``trips`` and ``total_amount``.

    Trips are summed before the zone joins, so those see one row per group. A zone with
    several versions counts its groups as often as it would count their trips."""
    cleansed = cleanse.cleanse_backfill(cleanse.stamp_processed_time(_trips(spark, folder), d.LOAD_TIME))
    groups = cleansed.groupBy("vendor", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_amount")
    )
    return enrich.attach_zone_names(groups, backfill_zones(spark, folder))


# ---------------------------------------------------------------- row operators


def decode_trip_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with codes replaced by the monthly labels."""
    return decode_trip_codes(_trips(spark, folder), MONTHLY)


def decode_trip_codes_backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with codes replaced by the backfill labels."""
    return decode_trip_codes(_trips(spark, folder), BACKFILL)


def trip_duration_query(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with whole elapsed minutes after the drop-off time."""
    return enrich.add_trip_duration(_trips(spark, folder))


def audit_out_of_range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trips outside the backfill window, listed in full."""
    return cleanse.audit_out_of_range(_trips(spark, folder), d.BACKFILL_START, d.BACKFILL_END)


def trips_by_pickup_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """One month's trips by pickup time alone."""
    return cleanse.filter_pickup_month(_trips(spark, folder), d.PICKUP_MONTH)


# ---------------------------------------------------------------- zone joins


def join_trip_zones_query(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names from every version of the dimension, as the pipeline joins them."""
    return enrich.attach_zone_names(
        _trips(spark, folder), read_zone_history(spark, folder), "PULocationID", "DOLocationID"
    )


def join_trip_zones_current_query(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names from the open version of each zone."""
    return enrich.attach_current_zone_names(_trips(spark, folder), read_zone_history(spark, folder))


def join_trip_zones_as_of_query(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names from the version valid at each pickup."""
    return enrich.attach_zone_names_as_of(_trips(spark, folder), read_zone_history(spark, folder))


# ---------------------------------------------------------------- summaries


def daily_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded daily summary of every landed trip."""
    return summary.daily_summary(_trips(spark, folder))


def daily_summary_rounded_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded daily summary of the backfill window."""
    return summary.daily_summary_rounded(cleanse.filter_trip_range(_trips(spark, folder), d.BACKFILL_START, d.BACKFILL_END))


def monthly_row_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Landed (bronze) rows per pickup month."""
    return reports.monthly_row_counts(_trips(spark, folder))


def hourly_zone_demand_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_zone_demand(_trips(spark, folder))


def rolling_7day_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_7day_revenue(spark, _trips(spark, folder))


def monthly_vendor_share_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_vendor_share(_trips(spark, folder))


def payment_mix_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix_by_month(_trips(spark, folder))


def month_over_month_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month_trips(_trips(spark, folder))


def airport_pickup_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    return reports.airport_pickup_summary(_trips(spark, folder), reports.airport_zone_ids(zones))


def zone_revenue_rank_by_borough_query(spark: SparkSession, folder: str) -> DataFrame:
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    return reports.zone_revenue_rank_by_borough(_trips(spark, folder), zones)


def tip_rate_by_hour_query(spark: SparkSession, folder: str) -> DataFrame:
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    return trip_patterns.tip_rate_by_hour(_trips(spark, folder), zones)


def zone_pair_fare_per_mile_query(spark: SparkSession, folder: str) -> DataFrame:
    return trip_patterns.zone_pair_fare_per_mile(_trips(spark, folder))


def peak_trips_under_way_query(spark: SparkSession, folder: str) -> DataFrame:
    return trip_patterns.peak_trips_under_way(_trips(spark, folder))


def shareable_trips_by_route_query(spark: SparkSession, folder: str) -> DataFrame:
    return trip_patterns.shareable_trips_by_route(_trips(spark, folder))


def daily_volume_alerts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Days from May to November whose number of trips is unusual for the vendor and weekday."""
    return quality.daily_volume_alerts(_trips(spark, folder), d.BACKFILL_START, next_month(d.PROCESSING_MONTH))


# ---------------------------------------------------------------- enriched reports


def revenue_by_vendor_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_vendor(backfill_journeys(spark, folder))


def max_vendor_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.max_vendor_revenue(backfill_journeys(spark, folder))


def top_vendor_revenue_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_vendor_revenue(backfill_journeys(spark, folder))


def top_pickup_boroughs_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_pickup_boroughs(backfill_journeys(spark, folder))


def top_borough_journeys_query(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_borough_journeys(backfill_journeys(spark, folder))


# ---------------------------------------------------------------- quality


def trip_quality_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    zones = snapshot_as_dimension_input(zone_snapshot(read_snapshots(spark, folder), d.BACKFILL_SNAPSHOT))
    return quality.trip_quality_profile(_trips(spark, folder), zones)


def duplicate_trip_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_trip_report(_trips(spark, folder))


def late_arrival_report_query(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_trips(spark, folder))


def vendor_data_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendor_data_quality(_trips(spark, folder))


def trip_speed_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trip_speed_outliers(_trips(spark, folder))


# ---------------------------------------------------------------- approximate and sampled


def approx_distinct_journeys_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_journeys_daily(_trips(spark, folder))


def approx_fare_quantiles_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_fare_quantiles_monthly(_trips(spark, folder))


def approx_duration_percentiles_by_zone_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_duration_percentiles_by_zone(_trips(spark, folder))


def approx_top_zone_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_zone_pairs(_trips(spark, folder), 20)


def stratified_trip_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    return sample.stratified_sample(_trips(spark, folder), d.SAMPLE_FRACTION, d.SAMPLE_SEED, sample.FILE_ROW)


def zone_journey_pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    ranks = graph.pagerank(graph.zone_trip_edges(_trips(spark, folder)))
    return ranks.select(F.col("id").cast("int").alias("location_id"), "rank")


# ---------------------------------------------------------------- learning


def fare_amount_regression_query(spark: SparkSession, folder: str) -> DataFrame:
    from taxilake.operators.learn import fare_regression

    return fare_regression(_trips(spark, folder))


def trip_duration_regression_query(spark: SparkSession, folder: str) -> DataFrame:
    from taxilake.operators.learn import duration_regression

    return duration_regression(_trips(spark, folder))


def zone_demand_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pickups per zone for October 2025 forecast from May to September."""
    from taxilake.operators.learn import demand_forecast

    return demand_forecast(_trips(spark, folder), d.BACKFILL_START, d.PICKUP_MONTH)


def zone_demand_clusters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones of the first snapshot grouped by hourly demand profile."""
    from taxilake.operators.learn import demand_clusters

    return demand_clusters(_trips(spark, folder))
