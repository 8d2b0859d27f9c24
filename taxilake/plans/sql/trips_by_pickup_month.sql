-- October 2025 by pickup time alone.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-10-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2025-11-01 00:00:00'
