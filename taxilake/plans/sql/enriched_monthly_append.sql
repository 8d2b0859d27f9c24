-- November 2025 trips with names from every version of the updated dimension.
WITH s AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'), ch AS (SELECT DISTINCT h.location_id FROM zone_history h JOIN s ON s.location_id = h.location_id WHERE h.end_date IS NULL AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone)),
closed AS (SELECT h.location_id, h.borough, h.zone, h.service_zone, h.effective_date,
       CASE WHEN h.end_date IS NULL AND EXISTS (
              SELECT 1 FROM s WHERE s.location_id = h.location_id
                AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone))
            THEN TIMESTAMPTZ '2026-01-15 07:00:00+00' ELSE h.end_date END AS end_date
FROM zone_history h),
bad AS (SELECT location_id FROM s GROUP BY location_id HAVING location_id IS NULL OR count(*) > 1),
updated AS (SELECT * FROM closed WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2026-01-15 07:00:00+00', CAST(NULL AS TIMESTAMPTZ) FROM s
WHERE location_id IN (SELECT location_id FROM ch) AND NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2026-01-15 07:00:00+00', CAST(NULL AS TIMESTAMPTZ) FROM s
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad) AND EXISTS (SELECT 1 FROM ch)
  AND location_id NOT IN (SELECT location_id FROM zone_history WHERE location_id IS NOT NULL)
UNION ALL
SELECT * FROM zone_history WHERE EXISTS (SELECT 1 FROM bad)),
dim AS (SELECT location_id, borough, zone FROM updated),
cleansed AS (
  SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC' WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         CASE RatecodeID WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE 'Unknown' END AS rate_type, store_and_fwd_flag, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file,
         TIMESTAMPTZ '2026-01-15 06:00:00+00' AS processed_timestamp
  FROM trip_records WHERE tpep_pickup_datetime >= TIMESTAMP '2025-11-01 00:00:00' AND tpep_dropoff_datetime < TIMESTAMP '2025-12-01 00:00:00'
),
enriched AS (
  SELECT c.vendor, c.tpep_pickup_datetime, c.tpep_dropoff_datetime,
         date_sub('minute', c.tpep_pickup_datetime, c.tpep_dropoff_datetime) AS trip_duration_mins,
         c.passenger_count, c.trip_distance, c.rate_type, c.store_and_fwd_flag,
         p.borough AS pu_borough, d.borough AS do_borough, p.zone AS pu_zone, d.zone AS do_zone,
         c.payment_type, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge,
         c.total_amount, c.congestion_surcharge, c.airport_fee, c.cbd_congestion_fee, c.source_file, c.processed_timestamp
  FROM cleansed c LEFT JOIN dim p ON p.location_id = c.pu_location_id LEFT JOIN dim d ON d.location_id = c.do_location_id
)
SELECT * FROM enriched
