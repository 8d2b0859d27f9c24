-- Landed trips with at least one fault, and all faults of each.
WITH numbered AS (SELECT t, row_number() OVER (PARTITION BY t) AS copy FROM trip_records t),
checked AS (
  SELECT t, list_filter([
    CASE WHEN t.tpep_pickup_datetime IS NULL OR t.tpep_dropoff_datetime IS NULL THEN 'missing time' END,
    CASE WHEN t.tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00' OR t.tpep_pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00' THEN 'impossible date' END,
    CASE WHEN t.tpep_dropoff_datetime < t.tpep_pickup_datetime THEN 'negative duration' END,
    CASE WHEN t.trip_distance < 0 OR t.trip_distance > 1000 THEN 'absurd distance' END,
    CASE WHEN abs(t.total_amount - (t.fare_amount + t.extra + t.mta_tax + t.tip_amount + t.tolls_amount + t.improvement_surcharge
                                    + t.congestion_surcharge + t.Airport_fee + t.cbd_congestion_fee)) >= 0.005 THEN 'charge mismatch' END,
    CASE WHEN copy > 1 THEN 'repeat' END], lambda x: x IS NOT NULL) AS reasons
  FROM numbered
)
SELECT unnest(t), reasons FROM checked WHERE len(reasons) > 0
