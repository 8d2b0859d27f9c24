"""Column names and schemas of the landed inputs and of each layer."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PROCESSED = "processed_timestamp"
SOURCE_FILE = "source_file"
PARTITION_MONTH = "pickup_month"

# A landed monthly trip file, in file order. Every column is nullable.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

# The landed rows as the trip table holds them: file columns plus the landing path.
LANDED_TRIP_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType())])

# Columns a load needs with the types it expects; other columns may ride along.
# Trip times may be stored with or without a zone.
EXPECTED_TRIP_TYPES = {
    "VendorID": ("int",),
    "PULocationID": ("int",),
    "DOLocationID": ("int",),
    "passenger_count": ("bigint",),
    "RatecodeID": ("bigint",),
    "payment_type": ("bigint",),
    "trip_distance": ("double",),
    "fare_amount": ("double",),
    "total_amount": ("double",),
    "Airport_fee": ("double",),
    PICKUP: ("timestamp", "timestamp_ntz"),
    DROPOFF: ("timestamp", "timestamp_ntz"),
}

# A zone lookup file as published (CSV with a header).
ZONE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

ZONE_KEY = "location_id"
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

# The type-2 zone dimension; the open version of a zone has a NULL end_date.
ZONE_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField(ZONE_KEY, T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("effective_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
    ]
)

# Backfill gold names the passenger mean in the singular, the monthly run in the plural.
GOLD_COLUMNS_BACKFILL = (
    "pickup_date",
    "total_trips",
    "avg_passenger_per_trip",
    "avg_distance_per_trip",
    "avg_fare_per_trip",
    "max_fare",
    "min_fare",
    "total_revenue",
)
GOLD_COLUMNS_MONTHLY = tuple(
    "avg_passengers_per_trip" if c == "avg_passenger_per_trip" else c for c in GOLD_COLUMNS_BACKFILL
)
