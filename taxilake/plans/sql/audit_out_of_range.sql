-- Trips outside the backfill window under three-valued logic.
SELECT * FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2025-05-01 00:00:00'
   OR tpep_dropoff_datetime >= TIMESTAMP '2025-11-01 00:00:00'
