-- Unrounded daily summary of every landed trip; NULL pickups form a NULL date.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       avg(passenger_count) AS avg_passengers_per_trip, avg(trip_distance) AS avg_distance_per_trip,
       avg(fare_amount) AS avg_fare_per_trip, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare,
       sum(total_amount) AS total_revenue
FROM trip_records GROUP BY 1
