-- Backfill trips whose zone names differ between the first and the last snapshot, with the last one's names.
WITH cleansed AS (
  SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC' WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Rate' WHEN 6 THEN 'Group' ELSE 'Unknown' END AS rate_type, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         CASE payment_type WHEN 0 THEN 'Flex Fare Trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file,
         TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp
  FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-11-01 00:00:00'
), old AS (SELECT LocationID AS id, Borough AS borough, Zone AS zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01'),
new AS (SELECT LocationID AS id, Borough AS borough, Zone AS zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'),
sound AS (
  SELECT (SELECT count(*) = count(DISTINCT id) FROM old) AND (SELECT count(*) = count(DISTINCT id) FROM new) AS ok
), named AS (
  SELECT c.*, p.borough AS pb, p.zone AS pz, d.borough AS db, d.zone AS dz,
         CASE WHEN q.id IS NULL THEN p.borough ELSE q.borough END AS pu_borough, CASE WHEN q.id IS NULL THEN p.zone ELSE q.zone END AS pu_zone,
         CASE WHEN e.id IS NULL THEN d.borough ELSE e.borough END AS do_borough, CASE WHEN e.id IS NULL THEN d.zone ELSE e.zone END AS do_zone
  FROM (SELECT * FROM cleansed WHERE (SELECT ok FROM sound)) c
  LEFT JOIN old p ON p.id = c.pu_location_id LEFT JOIN old d ON d.id = c.do_location_id
  LEFT JOIN new q ON q.id = c.pu_location_id LEFT JOIN new e ON e.id = c.do_location_id
)
SELECT vendor, tpep_pickup_datetime, tpep_dropoff_datetime,
       date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_mins,
       passenger_count, trip_distance, rate_type, store_and_fwd_flag, pu_borough, do_borough, pu_zone, do_zone,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, source_file, processed_timestamp
FROM named
WHERE (pb, pz, db, dz) IS DISTINCT FROM (pu_borough, pu_zone, do_borough, do_zone)
