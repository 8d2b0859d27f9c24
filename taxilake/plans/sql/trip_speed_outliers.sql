-- Trips with an impossible speed and the counts of their file.
WITH t AS (
  SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM trip_records
), s AS (
  SELECT *, CASE WHEN us > 0 THEN trip_distance / (us / 3600000000.0) END AS speed_mph FROM t
), o AS (
  SELECT *, coalesce(CASE WHEN us > 0 THEN speed_mph < 0 OR speed_mph > 100 WHEN us <= 0 THEN trip_distance <> 0 END, false) AS bad
  FROM s
), f AS (
  SELECT *, count(*) OVER (PARTITION BY source_file) AS file_trips,
         CAST(sum(bad::INT) OVER (PARTITION BY source_file) AS BIGINT) AS file_outliers FROM o
)
SELECT source_file, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       speed_mph, file_trips, file_outliers
FROM f WHERE bad
