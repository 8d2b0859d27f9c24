-- Gold after the upsert equals the summary of all loaded rows: each logged load plus the new files.
WITH new_files AS (SELECT DISTINCT path FROM landing_listing
                WHERE path LIKE '%.parquet' AND length > 0 AND path NOT IN (SELECT source_file FROM ingested_files)),
loaded AS (SELECT t.* FROM trip_records t JOIN ingested_files i ON i.source_file = t.source_file
           UNION ALL SELECT * FROM trip_records WHERE source_file IN (SELECT path FROM new_files)),
gold AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
         avg(passenger_count) AS avg_passengers_per_trip, avg(trip_distance) AS avg_distance_per_trip,
         avg(fare_amount) AS avg_fare_per_trip, max(fare_amount) AS max_fare, min(fare_amount) AS min_fare,
         sum(total_amount) AS total_revenue
  FROM loaded GROUP BY 1
)
SELECT * FROM gold
