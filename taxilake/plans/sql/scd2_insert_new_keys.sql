-- Open versions for snapshot ids the dimension never held.
WITH s AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01')
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2026-01-15 07:00:00+00' AS effective_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM s WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT location_id FROM zone_history WHERE location_id IS NOT NULL)
