-- Median fare per mile per directed zone pair and month.
SELECT PULocationID, DOLocationID, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
       quantile_cont(fare_amount / trip_distance, 0.5) AS median_fare_per_mile
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND fare_amount > 0 GROUP BY 1, 2, 3
