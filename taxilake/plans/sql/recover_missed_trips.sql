-- Trips picked up from May to November whose file or drop-off belongs to a later month, or that have no drop-off.
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS missed_month
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
  AND (tpep_dropoff_datetime IS NULL
       OR strftime(tpep_dropoff_datetime, '%Y-%m') > strftime(tpep_pickup_datetime, '%Y-%m')
       OR regexp_extract(source_file, '(\d{4}-\d{2})/[^/]+$', 1) > strftime(tpep_pickup_datetime, '%Y-%m'))
