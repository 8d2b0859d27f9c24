-- Backfill window with the backfill labels.
SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC' WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Rate' WHEN 6 THEN 'Group' ELSE 'Unknown' END AS rate_type, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         CASE payment_type WHEN 0 THEN 'Flex Fare Trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file,
         TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp
  FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-11-01 00:00:00'
