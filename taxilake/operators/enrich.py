"""Silver enrichment: zone names for both trip ends and the trip's minutes.

The joins carry no hints. The zone dimension is far below Spark's own broadcast
threshold, so the trip side is not shuffled and a hot zone costs nothing extra; a
dimension beyond it is shuffled, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.time import instant_micros, ntz_micros, trip_minutes
from taxilake.schemas import DROPOFF, PICKUP, ZONE_KEY

DURATION = "trip_duration_mins"
_MIN_MICROS = -(2**63)
_MAX_MICROS = 2**63 - 1


def add_trip_duration(trips: DataFrame, after: str = DROPOFF, name: str = DURATION) -> DataFrame:
    """Insert whole elapsed minutes (truncated toward zero) right after ``after``."""
    projection = []
    for c in trips.columns:
        projection.append(F.col(c))
        if c == after:
            projection.append(trip_minutes(PICKUP, DROPOFF).alias(name))
    return trips.select(*projection)


def _role(zones: DataFrame, role: str, extra: list[str] | None = None) -> DataFrame:
    cols = [
        F.col(ZONE_KEY).alias(f"_{role}_key"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    ]
    cols += [F.col(c).alias(f"_{role}{c}") for c in (extra or [])]
    return zones.select(*cols)


def _place_names(joined: DataFrame, columns: list[str], pu_col: str, do_col: str) -> DataFrame:
    """The pickup-id slot becomes pu_borough, do_borough; the drop-off-id slot
    pu_zone, do_zone; every other column keeps its place."""
    projection = []
    for c in columns:
        if c == pu_col:
            projection += [F.col("pu_borough"), F.col("do_borough")]
        elif c == do_col:
            projection += [F.col("pu_zone"), F.col("do_zone")]
        else:
            projection.append(F.col(c))
    return joined.select(*projection)


def attach_zone_names(
    trips: DataFrame, zones: DataFrame, pu_col: str = "pu_location_id", do_col: str = "do_location_id"
) -> DataFrame:
    """Left-join every zone row whose id matches each trip end.

    A zone with two versions doubles its trips (four times when at both ends); no
    match or a NULL id gives one row with NULL names.
    """
    joined = trips.join(_role(zones, "pu"), F.col(pu_col) == F.col("_pu_key"), "left").join(
        _role(zones, "do"), F.col(do_col) == F.col("_do_key"), "left"
    )
    return _place_names(joined, trips.columns, pu_col, do_col)


def open_versions(dimension: DataFrame) -> DataFrame:
    """The open rows (NULL end_date) of a type-2 dimension, identical rows once."""
    return dimension.where(F.col("end_date").isNull()).distinct()


def attach_current_zone_names(
    trips: DataFrame, dimension: DataFrame, pu_col: str = "PULocationID", do_col: str = "DOLocationID"
) -> DataFrame:
    """Zone names from the open version of each zone only: one row per trip when
    each zone has one open version."""
    return attach_zone_names(trips, open_versions(dimension), pu_col, do_col)


def validity_ranges(dimension: DataFrame) -> DataFrame:
    """Each distinct version with ``[_from, _to)`` in UTC microseconds. A zone's
    earliest version is valid from the beginning of time; an open one has no end."""
    versions = dimension.distinct()
    first = F.min("effective_date").over(Window.partitionBy(ZONE_KEY))
    return (
        versions.withColumn("_first", first)
        .withColumn(
            "_from",
            F.when(F.col("effective_date") == F.col("_first"), F.lit(_MIN_MICROS)).otherwise(
                instant_micros("effective_date")
            ),
        )
        .withColumn("_to", F.coalesce(instant_micros("end_date"), F.lit(_MAX_MICROS)))
        .select(ZONE_KEY, "borough", "zone", "_from", "_to")
    )


def attach_zone_names_as_of(
    trips: DataFrame, dimension: DataFrame, pu_col: str = "PULocationID", do_col: str = "DOLocationID"
) -> DataFrame:
    """Zone names from the version valid at each trip's pickup.

    An equi-join on the zone id with the validity range as an extra join condition:
    with a broadcast dimension each trip probes its id's few versions only. A NULL
    pickup or id, or no valid version, gives NULL names.
    """
    ranges = validity_ranges(dimension)
    pu, do = _role(ranges, "pu", ["_from", "_to"]), _role(ranges, "do", ["_from", "_to"])
    at = F.col("_pickup_us")
    joined = (
        trips.withColumn("_pickup_us", ntz_micros(PICKUP))
        .join(
            pu,
            (F.col(pu_col) == F.col("_pu_key")) & (at >= F.col("_pu_from")) & (at < F.col("_pu_to")),
            "left",
        )
        .join(
            do,
            (F.col(do_col) == F.col("_do_key")) & (at >= F.col("_do_from")) & (at < F.col("_do_to")),
            "left",
        )
    )
    return _place_names(joined, trips.columns, pu_col, do_col)


def enrich_trips(cleansed: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver enrichment as the pipeline runs it: names from every zone row given,
    then trip minutes after the drop-off time."""
    return add_trip_duration(attach_zone_names(cleansed, zones))
