-- The gold table after a full backfill.
WITH cleansed AS (
  SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC' WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated Rate' WHEN 6 THEN 'Group' ELSE 'Unknown' END AS rate_type, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         CASE payment_type WHEN 0 THEN 'Flex Fare Trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file,
         TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp
  FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-11-01 00:00:00'
), dim AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01'),
enriched AS (
  SELECT c.vendor, c.tpep_pickup_datetime, c.tpep_dropoff_datetime,
         date_sub('minute', c.tpep_pickup_datetime, c.tpep_dropoff_datetime) AS trip_duration_mins,
         c.passenger_count, c.trip_distance, c.rate_type, c.store_and_fwd_flag,
         p.borough AS pu_borough, d.borough AS do_borough, p.zone AS pu_zone, d.zone AS do_zone,
         c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge,
         c.total_amount, c.congestion_surcharge, c.airport_fee, c.cbd_congestion_fee, c.source_file, c.processed_timestamp
  FROM cleansed c LEFT JOIN dim p ON p.location_id = c.pu_location_id LEFT JOIN dim d ON d.location_id = c.do_location_id
),
g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
         sum(passenger_count) AS sp, count(passenger_count) AS np,
         sum(CAST(round(trip_distance * 100) AS BIGINT)) AS sd, count(trip_distance) AS nd,
         sum(CAST(round(fare_amount * 100) AS BIGINT)) AS sf, count(fare_amount) AS nf,
         max(CAST(round(fare_amount * 100) AS BIGINT)) AS mx, min(CAST(round(fare_amount * 100) AS BIGINT)) AS mn,
         sum(CAST(round(total_amount * 100) AS BIGINT)) AS st
  FROM enriched GROUP BY 1
), gold AS (
  SELECT pickup_date, total_trips,
         CASE WHEN np > 0 THEN sign(sp) * ((abs(sp) * 20 + np) // (2 * np)) / 1e1 END AS avg_passenger_per_trip,
         CASE WHEN nd > 0 THEN sign(sd) * ((abs(sd) * 2 + 10 * nd) // (20 * nd)) / 1e1 END AS avg_distance_per_trip,
         CASE WHEN nf > 0 THEN sign(sf) * ((abs(sf) * 2 + nf) // (2 * nf)) / 1e2 END AS avg_fare_per_trip,
         mx / 1e2 AS max_fare, mn / 1e2 AS min_fare, st / 1e2 AS total_revenue
  FROM g
)
SELECT * FROM gold
