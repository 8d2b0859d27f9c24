-- Bronze after purging pickups from 2025-11-01: earlier and NULL pickups stay.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2025-11-01 00:00:00' OR tpep_pickup_datetime IS NULL
