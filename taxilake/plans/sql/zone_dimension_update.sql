-- A snapshot with a NULL or repeated id is rejected and the dimension kept.
-- The type-2 update with the 2025-11-01 snapshot: closed rows, reopened versions and,
-- because some zone changed, new zones.
WITH s AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'), ch AS (SELECT DISTINCT h.location_id FROM zone_history h JOIN s ON s.location_id = h.location_id WHERE h.end_date IS NULL AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone)),
closed AS (SELECT h.location_id, h.borough, h.zone, h.service_zone, h.effective_date,
       CASE WHEN h.end_date IS NULL AND EXISTS (
              SELECT 1 FROM s WHERE s.location_id = h.location_id
                AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone))
            THEN TIMESTAMPTZ '2026-01-15 07:00:00+00' ELSE h.end_date END AS end_date
FROM zone_history h),
bad AS (SELECT location_id FROM s GROUP BY location_id HAVING location_id IS NULL OR count(*) > 1)
SELECT * FROM closed WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2026-01-15 07:00:00+00', CAST(NULL AS TIMESTAMPTZ) FROM s
WHERE location_id IN (SELECT location_id FROM ch) AND NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2026-01-15 07:00:00+00', CAST(NULL AS TIMESTAMPTZ) FROM s
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad) AND EXISTS (SELECT 1 FROM ch)
  AND location_id NOT IN (SELECT location_id FROM zone_history WHERE location_id IS NOT NULL)
UNION ALL
SELECT * FROM zone_history WHERE EXISTS (SELECT 1 FROM bad)
