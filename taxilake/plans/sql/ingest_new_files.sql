-- Rows of listed parquet files with content that were never ingested, stamped with the load time.
WITH new_files AS (SELECT DISTINCT path FROM landing_listing
                WHERE path LIKE '%.parquet' AND length > 0 AND path NOT IN (SELECT source_file FROM ingested_files))
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp FROM trip_records WHERE source_file IN (SELECT path FROM new_files)
