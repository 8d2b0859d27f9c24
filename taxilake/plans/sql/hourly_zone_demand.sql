-- Trips and revenue per pickup zone and clock hour.
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
       count(*) AS trips, sum(total_amount) AS total_revenue
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
