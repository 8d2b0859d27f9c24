"""Data-quality reports: trip profile, repeated rows, late arrivals, landed file
checks, dimension integrity and the zone change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.codes import UNKNOWN, VENDOR_LABELS
from taxilake.functions.decode import decode_code
from taxilake.functions.time import instant_micros, ntz, ntz_micros, pickup_date, year_month
from taxilake.operators.spread import spread_rows
from taxilake.schemas import DROPOFF, EXPECTED_TRIP_TYPES, PICKUP, SOURCE_FILE, ZONE_KEY

_MAX_MICROS = 2**63 - 1


def _flag(cond) -> F.Column:
    """1 when ``cond`` is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def trip_quality_profile(trips: DataFrame, known_zone_ids: DataFrame) -> DataFrame:
    """Per pickup month: trips, negative durations, negative fares, missing
    passengers, unknown pickup zones and month-crossing trips.

    Trips are first reduced to one row per (month, pickup zone); only those rows meet
    the zone list, so the membership test never touches individual trips.
    """
    flags = trips.select(
        year_month(PICKUP).alias("year_month"),
        F.col("PULocationID").alias("_zone"),
        _flag(F.col(DROPOFF) < F.col(PICKUP)).alias("_neg_dur"),
        _flag(F.col("fare_amount") < 0).alias("_neg_fare"),
        _flag(F.col("passenger_count").isNull()).alias("_no_pax"),
        _flag(
            F.col(PICKUP).isNotNull()
            & F.col(DROPOFF).isNotNull()
            & (year_month(PICKUP) != year_month(DROPOFF))
        ).alias("_cross"),
    )
    per_zone = flags.groupBy("year_month", "_zone").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_neg_dur").alias("_neg_dur"),
        F.sum("_neg_fare").alias("_neg_fare"),
        F.sum("_no_pax").alias("_no_pax"),
        F.sum("_cross").alias("_cross"),
    )
    ids = known_zone_ids.select(F.col(ZONE_KEY).alias("_zone")).where(F.col("_zone").isNotNull()).distinct()
    marked = per_zone.join(ids.withColumn("_known", F.lit(True)), "_zone", "left")
    unknown = F.when(F.col("_known").isNull(), F.col("_n")).otherwise(F.lit(0))
    return marked.groupBy("year_month").agg(
        F.sum("_n").cast("bigint").alias("trips"),
        F.sum("_neg_dur").cast("bigint").alias("negative_duration"),
        F.sum("_neg_fare").cast("bigint").alias("negative_fare"),
        F.sum("_no_pax").cast("bigint").alias("null_passengers"),
        F.sum(unknown).cast("bigint").alias("unknown_pickup_zone"),
        F.sum("_cross").cast("bigint").alias("crosses_month"),
    )


def duplicate_trip_report(trips: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows (every column compared, NULL equal to
    NULL) and repeated rows. Rows are grouped on all columns first, which spreads
    even one huge file across tasks of a bounded size; the per-file step then sees
    one row per distinct trip."""
    whole = [name for name, kind in trips.dtypes if kind not in ("double", "float")]
    distinct_rows = spread_rows(trips, *whole).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct_rows.groupBy(SOURCE_FILE).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_file.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def file_month(path_col: str = SOURCE_FILE) -> F.Column:
    """The ``yyyy-MM`` folder of a landing path, NULL when it has none."""
    found = F.regexp_extract(F.col(path_col), r"(?:^|/)trips/(\d{4}-\d{2})/", 1)
    return F.when(found != "", found)


def late_arrival_report(trips: DataFrame) -> DataFrame:
    """Per landed file: rows whose pickup lies before, after or outside the month the
    file was delivered for. Months compare as ``yyyy-MM`` text."""
    per_month = trips.groupBy(SOURCE_FILE, year_month(PICKUP).alias("_ym")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    fm = file_month()
    per_file = per_month.withColumn("file_month", fm)
    n = F.col("_n")
    return per_file.groupBy(SOURCE_FILE, "file_month").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.sum(F.when(F.col("_ym") < F.col("file_month"), n).otherwise(0)).cast("bigint").alias("pickup_before"),
        F.sum(F.when(F.col("_ym") > F.col("file_month"), n).otherwise(0)).cast("bigint").alias("pickup_after"),
        F.sum(F.when(F.col("_ym").isNull(), n).otherwise(0)).cast("bigint").alias("pickup_null"),
    )


# ---------------------------------------------------------------- landed files


def schema_matches(schema: T.StructType, expected: dict[str, tuple[str, ...]] = EXPECTED_TRIP_TYPES) -> bool:
    """Whether every expected column is present with an accepted type; extra
    columns are allowed."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return all(types.get(name) in accepted for name, accepted in expected.items())


def landing_schema_report(listing: DataFrame, contents: DataFrame) -> DataFrame:
    """One row per listed ``.parquet`` path: whether it is readable, whether its
    schema has the expected columns and types, and its row count.

    ``contents`` holds the rows of the landed files with their ``source_file``; its
    schema is the files' schema. A zero-length file is unreadable.
    """
    ok = schema_matches(contents.schema)
    counts = contents.groupBy(F.col(SOURCE_FILE).alias("path")).agg(F.count(F.lit(1)).alias("_rows"))
    files = listing.where(F.col("path").endswith(".parquet")).select("path", "length")
    joined = files.join(counts, "path", "left")
    readable = F.col("length") > 0
    return joined.select(
        "path",
        "length",
        readable.alias("readable"),
        F.when(readable, F.lit(ok)).alias("schema_ok"),
        F.when(readable, F.coalesce(F.col("_rows"), F.lit(0))).cast("bigint").alias("rows"),
    )


class SchemaDrift(ValueError):
    """A file about to be loaded lacks an expected column or has another type."""


def assert_loadable(report: DataFrame, paths: DataFrame | None = None) -> None:
    """Stop a load before it writes when a file to load is unreadable or drifted."""
    to_check = report if paths is None else report.join(paths, "path", "left_semi")
    bad = to_check.where(~F.coalesce(F.col("schema_ok"), F.lit(False)) & F.col("readable"))
    bad_paths = [r["path"] for r in bad.select("path").limit(20).collect()]
    if bad_paths:
        raise SchemaDrift(f"unexpected schema in landed files: {bad_paths}")


# ---------------------------------------------------------------- dimension


def zone_dimension_integrity(dimension: DataFrame) -> DataFrame:
    """Zone ids whose type-2 history is broken, one row per (id, issue).

    Overlaps are found with a sweep per id: versions ordered by start overlap an
    earlier one when they start before the latest earlier end, and a later one when
    they end after the next start. No pairs are formed.
    """
    d = dimension.where(F.col(ZONE_KEY).isNotNull()).select(
        ZONE_KEY,
        instant_micros("effective_date").alias("_s"),
        F.coalesce(instant_micros("end_date"), F.lit(_MAX_MICROS)).alias("_e"),
        F.col("end_date").isNull().alias("_open"),
    )
    per_id = d.groupBy(ZONE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_open").cast("int")).alias("_open_rows"),
        F.sum(F.when(F.col("_e") <= F.col("_s"), 1).otherwise(0)).alias("_bad_rows"),
    )
    nonempty = d.where(F.col("_e") > F.col("_s"))
    by_start = Window.partitionBy(ZONE_KEY).orderBy("_s", "_e")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    swept = nonempty.withColumn("_prev_end", F.max("_e").over(earlier)).withColumn(
        "_next_start", F.lead("_s").over(by_start)
    )
    overlapping = (
        swept.where(
            (F.col("_prev_end").isNotNull() & (F.col("_s") < F.col("_prev_end")))
            | (F.col("_next_start").isNotNull() & (F.col("_e") > F.col("_next_start")))
        )
        .groupBy(ZONE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(ZONE_KEY, F.lit("overlapping_versions").alias("issue"), "rows")
    )
    no_open = per_id.where(F.col("_open_rows") == 0).select(
        ZONE_KEY, F.lit("no_open_version").alias("issue"), F.col("_rows").alias("rows")
    )
    several = per_id.where(F.col("_open_rows") >= 2).select(
        ZONE_KEY, F.lit("several_open_versions").alias("issue"), F.col("_open_rows").cast("bigint").alias("rows")
    )
    backwards = per_id.where(F.col("_bad_rows") > 0).select(
        ZONE_KEY, F.lit("ends_before_start").alias("issue"), F.col("_bad_rows").cast("bigint").alias("rows")
    )
    return no_open.unionByName(several).unionByName(overlapping).unionByName(backwards)


def zone_change_log(snapshots: DataFrame) -> DataFrame:
    """For each snapshot after the first, the ids added, removed or changed since the
    previous one. An id's value is the set of its distinct attribute rows (NULL equal
    to NULL, text compared exactly)."""
    rows = snapshots.where(F.col("LocationID").isNotNull())
    values = rows.groupBy("snapshot_date", F.col("LocationID").alias("location_id")).agg(
        F.to_json(
            F.array_sort(F.collect_set(F.struct("Borough", "Zone", "service_zone"))),
            {"ignoreNullFields": "false"},
        ).alias("_value")
    )
    # One row per download date: ordering them is a tiny single-partition window.
    dates = snapshots.select("snapshot_date").distinct()
    by_date = Window.orderBy("snapshot_date")
    ordered = dates.withColumn("_next", F.lead("snapshot_date").over(by_date)).withColumn(
        "_prev", F.lag("snapshot_date").over(by_date)
    )
    previous = values.join(ordered, "snapshot_date").where(F.col("_next").isNotNull()).select(
        F.col("_next").alias("snapshot_date"), "location_id", F.col("_value").alias("_before")
    )
    later_dates = ordered.where(F.col("_prev").isNotNull()).select("snapshot_date")
    current = values.join(later_dates, "snapshot_date", "left_semi")
    both = current.join(previous, ["snapshot_date", "location_id"], "full_outer")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_value").isNull(), F.lit("removed"))
        .when(F.col("_value") != F.col("_before"), F.lit("changed"))
    )
    return both.select("snapshot_date", "location_id", change.alias("change")).where(F.col("change").isNotNull())


CHARGES = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "Airport_fee", "cbd_congestion_fee",
]


def with_fault_reasons(trips: DataFrame, earliest: str = "2025-04-01", latest: str = "2026-01-01", most_miles: float = 1000.0) -> DataFrame:
    """``trips`` with ``reasons``, an array of what is wrong with each row; empty for a clean one.

    Pickups should lie from ``earliest`` to before ``latest``. Of rows that are equal in every column, all but one are
    repeats. Equal rows are counted before they are shuffled, so a row repeated very often costs no more than others.
    """
    charged = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    checks = {
        "missing time": F.col(PICKUP).isNull() | F.col(DROPOFF).isNull(),
        "impossible date": (F.col(PICKUP) < ntz(earliest)) | (F.col(PICKUP) >= ntz(latest)),
        "negative duration": F.col(DROPOFF) < F.col(PICKUP),
        "absurd distance": (F.col("trip_distance") < 0) | (F.col("trip_distance") > most_miles),
        "charge mismatch": F.abs(F.col("total_amount") - charged) >= 0.005,
        "repeat": F.col("_copy") > 1,
    }
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.select(*trips.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy"))
    reasons = F.array_compact(F.array(*(F.when(check, reason) for reason, check in checks.items())))
    return copies.select(*trips.columns, reasons.alias("reasons"))


def vendor_data_quality(trips: DataFrame, most_miles: float = 1000.0) -> DataFrame:
    """Per vendor label and pickup month, the shares of trips with a negative duration, an
    absurd distance, charges that do not add up to the total, or any of these.

    A check that needs a missing value counts as passed.
    """
    charged = sum((F.col(c) for c in CHARGES[1:]), F.col(CHARGES[0]))
    checks = {
        "negative_duration": F.col(DROPOFF) < F.col(PICKUP),
        "absurd_distance": (F.col("trip_distance") < 0) | (F.col("trip_distance") > most_miles),
        "charge_mismatch": F.abs(F.col("total_amount") - charged) >= 0.005,
    }
    flags = trips.select(
        decode_code("VendorID", VENDOR_LABELS, UNKNOWN).alias("vendor"),
        year_month(PICKUP).alias("year_month"),
        *(_flag(check).alias(name) for name, check in checks.items()),
    ).withColumn("bad", F.greatest(*checks))
    return flags.groupBy("vendor", "year_month").agg(
        F.count(F.lit(1)).alias("trips"), *(F.avg(name).alias(f"{name}_share") for name in [*checks, "bad"])
    )


def trip_speed_outliers(trips: DataFrame, most_mph: float = 100.0) -> DataFrame:
    """Trips with an impossible speed, with the number of trips and of outliers in their file.

    A trip without duration is one if it covers any distance. Files are counted in a pass of
    their own that reads only what the check needs; just the outliers meet those counts.
    """
    micros = ntz_micros(DROPOFF) - ntz_micros(PICKUP)
    speed = F.when(micros > 0, F.col("trip_distance") / (micros / 3_600_000_000))
    impossible = F.when(micros > 0, (speed < 0) | (speed > most_mph)).otherwise(F.col("trip_distance") != 0)
    impossible = impossible & micros.isNotNull()
    per_file = trips.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("file_trips"), F.count_if(impossible).alias("file_outliers")
    )
    outliers = trips.where(impossible).select(
        SOURCE_FILE, "VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", speed.alias("speed_mph")
    )
    return outliers.join(per_file, SOURCE_FILE)


def daily_volume_alerts(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each vendor's trips per date from ``start`` to before ``end``, against the same weekday of the four weeks before.

    ``expected_trips`` is the median of those four dates (NULL in the first four weeks). ``alert`` is
    'low' below half of it and 'high' above twice as many. Dates without trips count as zero, and a
    NULL vendor is one of its own. Only one row per vendor and date is left when dates are compared.
    """
    per_day = (
        trips.where((F.col(PICKUP) >= ntz(start)) & (F.col(PICKUP) < ntz(end)))
        .groupBy("VendorID", pickup_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # Every vendor gets a row without trips for each date, to be added to what the date has.
    dates = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    no_trips = per_day.select("VendorID").distinct().select("VendorID", F.explode(dates).alias("pickup_date"), F.lit(0).cast("long").alias("trips"))
    series = per_day.unionByName(no_trips).groupBy("VendorID", "pickup_date").agg(F.sum("trips").alias("trips"))

    in_order = Window.partitionBy("VendorID").orderBy("pickup_date")
    before = F.sort_array(F.array(*(F.lag("trips", 7 * week).over(in_order) for week in (1, 2, 3, 4))))
    full = F.lag("trips", 28).over(in_order).isNotNull()
    expected = F.when(full, (before[1] + before[2]) / 2)
    alert = F.when(F.col("trips") < F.col("expected_trips") / 2, "low").when(F.col("trips") > 2 * F.col("expected_trips"), "high")
    return series.withColumn("expected_trips", expected).withColumn("alert", alert)
