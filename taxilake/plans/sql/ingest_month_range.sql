-- Rows of the 2025-05 to 2025-10 folders, stamped with the load time.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp FROM trip_records
WHERE source_file LIKE 'landing/trips/2025-%' AND source_file LIKE '%.parquet'
  AND substr(source_file, 15, 7) BETWEEN '2025-05' AND '2025-10' AND substr(source_file, 22, 1) = '/'
