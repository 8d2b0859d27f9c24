-- Per pickup month: negative durations, negative fares, missing passengers, unknown zones, month crossers.
WITH ids AS (SELECT DISTINCT LocationID FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01' AND LocationID IS NOT NULL)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM ids)) AS unknown_pickup_zone,
       count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> strftime(tpep_dropoff_datetime, '%Y-%m')) AS crosses_month
FROM trip_records GROUP BY 1
