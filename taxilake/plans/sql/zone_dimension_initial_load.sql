-- One open version per line of the 2025-05-01 lookup, effective at the load time.
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone,
       TIMESTAMPTZ '2026-01-15 06:00:00+00' AS effective_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01'
