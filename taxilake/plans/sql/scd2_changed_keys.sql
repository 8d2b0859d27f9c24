-- Ids whose open version the 2025-11-01 snapshot closes.
WITH s AS (SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'), ch AS (SELECT DISTINCT h.location_id FROM zone_history h JOIN s ON s.location_id = h.location_id WHERE h.end_date IS NULL AND (h.borough <> s.borough OR h.zone <> s.zone OR h.service_zone <> s.service_zone))
SELECT location_id FROM ch
