-- Trips per layer when October's run is complete and November's has stopped before gold, then after it is resumed.
WITH n AS (
  SELECT count(*) FILTER (WHERE tpep_pickup_datetime >= '2025-10-01' AND tpep_dropoff_datetime < '2025-11-01') AS october,
         count(*) FILTER (WHERE tpep_pickup_datetime >= '2025-11-01' AND tpep_dropoff_datetime < '2025-12-01') AS november
  FROM trip_records
)
SELECT layer, CASE WHEN early THEN october + november ELSE october END AS trips_before, october + november AS trips_after
FROM n, (VALUES ('cleansed', true), ('enriched', true), ('gold', false), ('export', false)) l(layer, early)
