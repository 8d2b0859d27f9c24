-- Whole minutes from pickup to drop-off, truncated toward zero, after the drop-off time.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_mins,
       passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file
FROM trip_records
