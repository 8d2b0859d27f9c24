-- Every dimension row; open rows the 2025-11-01 snapshot contradicts under <> are closed at the run time.
WITH s AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01')
SELECT h.location_id, h.borough, h.zone, h.service_zone, h.effective_date,
       CASE WHEN h.end_date IS NULL AND EXISTS (
              SELECT 1 FROM s WHERE s.location_id = h.location_id
                AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone))
            THEN TIMESTAMPTZ '2026-01-15 07:00:00+00' ELSE h.end_date END AS end_date
FROM zone_history h
