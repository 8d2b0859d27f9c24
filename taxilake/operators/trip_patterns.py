"""How trips behave: tips by hour, prices per route, and trips under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.functions.time import ntz_micros, pickup_date, year_month
from taxilake.operators.spread import spread_rows
from taxilake.schemas import DROPOFF, PICKUP

CARD = 1


def tip_rate_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips, the share of them with a tip and the mean tip in percent of the fare, per
    pickup hour and borough.

    Trips are summed per hour and zone before they meet the zone list. A zone listed with
    several boroughs counts in each; unknown zones have a NULL borough.
    """
    tip = F.coalesce(F.col("tip_amount"), F.lit(0.0))
    percent = F.when(F.col("fare_amount") > 0, 100 * tip / F.col("fare_amount"))
    per_zone = (
        trips.where((F.col("payment_type") == CARD) & F.col(PICKUP).isNotNull())
        .groupBy(F.hour(PICKUP).alias("pickup_hour"), F.col("PULocationID").alias("location_id"))
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.count_if(tip > 0).alias("_tipped"),
            F.sum(percent).alias("_percent"),
            F.count(percent).alias("_priced"),
        )
    )
    boroughs = zones.select("location_id", "borough").distinct()
    return (
        per_zone.join(boroughs, "location_id", "left")
        .groupBy("pickup_hour", "borough")
        .agg(
            F.sum("_trips").alias("card_trips"),
            (F.sum("_tipped") / F.sum("_trips")).alias("tipped_share"),
            F.try_divide(F.sum("_percent"), F.sum("_priced")).alias("mean_tip_pct"),
        )
    )


def zone_pair_fare_per_mile(trips: DataFrame) -> DataFrame:
    """The exact median fare per mile of each directed zone pair and month.

    Equal prices are counted together first. The median is then read off running counts,
    which Spark can spill, so a pair with very many trips needs no large buffer.
    """
    keys = ["PULocationID", "DOLocationID", "year_month"]
    prices = (
        trips.where(F.col(PICKUP).isNotNull() & (F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
        .groupBy(
            "PULocationID",
            "DOLocationID",
            year_month(PICKUP).alias("year_month"),
            (F.col("fare_amount") / F.col("trip_distance")).alias("_price"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    pair = Window.partitionBy(*keys)
    upto = pair.orderBy("_price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = prices.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(pair))
    # The two middle values are the first ones that half of the trips do not exceed.
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("_price")))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col("_price")))
    return counted.groupBy(*keys).agg(
        F.sum("_n").alias("trips"), ((lower + upper) / 2).alias("median_fare_per_mile")
    )


def peak_trips_under_way(trips: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Per date, the largest number of trips under way at one moment, and the first such moment.

    Every trip adds one at its pickup and takes one away at its drop-off; one that runs past
    midnight starts anew there. Changes are summed per moment before the running total, so a
    date costs one row per distinct moment, however many trips it has. Longer trips than
    ``longest_hours`` are meters left running and do not count.
    """
    start, end = F.col(PICKUP), F.col(DROPOFF)
    length = ntz_micros(DROPOFF) - ntz_micros(PICKUP)
    midnight = lambda ts: F.to_date(ts).cast("timestamp_ntz")
    change = lambda moment, by: F.struct(moment.alias("moment"), F.lit(by).alias("by"))
    # A drop-off at midnight ends a trip of the day before, so it leaves nothing on its own date.
    overnight = (F.to_date(end) > F.to_date(start)) & (end > midnight(end))
    same_date = F.to_date(end) == F.to_date(start)
    changes = (
        F.when(same_date, F.array(change(start, 1), change(end, -1)))
        .when(overnight, F.array(change(start, 1), change(midnight(end), 1), change(end, -1)))
        .otherwise(F.array(change(start, 1)))
    )
    moments = (
        trips.where((length > 0) & (length <= longest_hours * 3_600_000_000))
        .select(F.explode(changes).alias("c"))
        .groupBy(pickup_date(F.col("c.moment")).alias("trip_date"), F.col("c.moment").alias("moment"))
        .agg(F.sum("c.by").alias("by"))
    )
    so_far = Window.partitionBy("trip_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = moments.withColumn("trips", F.sum("by").over(so_far))
    best = F.max(F.struct("trips", (-ntz_micros("moment")).alias("earliest"), "moment"))
    return running.groupBy("trip_date").agg(best.alias("best")).select(
        "trip_date", F.col("best.trips").alias("peak_trips"), F.col("best.moment").alias("peak_time")
    )


def _joined_runs(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join parts (first, last, trips) of the same keys that follow each other within ``gap`` microseconds."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    begins = F.when(F.col("first") - F.lag("last").over(in_order) <= gap, 0).otherwise(1)
    return (
        parts.withColumn("_begins", begins)
        .withColumn("_run", F.sum("_begins").over(in_order))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))
        .drop("_run")
    )


def shareable_trips_by_route(trips: DataFrame, minutes: int = 5) -> DataFrame:
    """Per pickup and drop-off zone, the trips and how many pairs of them could have shared a cab.

    Two trips can share one if their pickups are at most ``minutes`` apart. Where each pickup of a
    run follows the one before within that time, neighbours pair up and at most one trip is left
    over. Runs are found per date first, so a busy route is spread over its dates; what is left of
    a date is at most one run per gap, and runs that cross midnight are joined then. Equal rows
    are one trip.
    """
    route, gap = ["PULocationID", "DOLocationID"], minutes * 60_000_000
    moments = (
        spread_rows(trips.dropna(subset=[*route, PICKUP]), *route, PICKUP)
        .distinct()
        .groupBy(*route, PICKUP)
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(*route, pickup_date(PICKUP).alias("_date"), ntz_micros(PICKUP).alias("first"), ntz_micros(PICKUP).alias("last"), "trips")
    )
    runs = _joined_runs(_joined_runs(moments, [*route, "_date"], gap).drop("_date"), route, gap)
    return runs.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_rides"))
