-- Ids added, removed or changed between consecutive snapshots (values compared as sets of rows).
WITH r AS (SELECT DISTINCT snapshot_date, LocationID AS location_id, Borough, Zone, service_zone
           FROM zone_snapshots WHERE LocationID IS NOT NULL),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
          FROM (SELECT DISTINCT snapshot_date FROM zone_snapshots)),
cur AS (SELECT DISTINCT d.snapshot_date, d.prev, r.location_id FROM r JOIN dates d USING (snapshot_date)
        WHERE d.prev IS NOT NULL),
old AS (SELECT DISTINCT d.snapshot_date, d.prev, r.location_id FROM dates d JOIN r ON r.snapshot_date = d.prev),
diff AS (
  SELECT DISTINCT c.snapshot_date, c.location_id FROM cur c JOIN r a ON a.snapshot_date = c.snapshot_date AND a.location_id = c.location_id
  WHERE NOT EXISTS (SELECT 1 FROM r b WHERE b.snapshot_date = c.prev AND b.location_id = c.location_id
                      AND b.Borough IS NOT DISTINCT FROM a.Borough AND b.Zone IS NOT DISTINCT FROM a.Zone
                      AND b.service_zone IS NOT DISTINCT FROM a.service_zone)
  UNION
  SELECT DISTINCT c.snapshot_date, c.location_id FROM cur c JOIN r b ON b.snapshot_date = c.prev AND b.location_id = c.location_id
  WHERE NOT EXISTS (SELECT 1 FROM r a WHERE a.snapshot_date = c.snapshot_date AND a.location_id = c.location_id
                      AND b.Borough IS NOT DISTINCT FROM a.Borough AND b.Zone IS NOT DISTINCT FROM a.Zone
                      AND b.service_zone IS NOT DISTINCT FROM a.service_zone))
SELECT snapshot_date, location_id, 'added' AS change FROM cur
WHERE (snapshot_date, location_id) NOT IN (SELECT (snapshot_date, location_id) FROM old)
UNION ALL
SELECT snapshot_date, location_id, 'removed' FROM old
WHERE (snapshot_date, location_id) NOT IN (SELECT (snapshot_date, location_id) FROM cur)
UNION ALL
SELECT d.snapshot_date, d.location_id, 'changed' FROM diff d
WHERE (d.snapshot_date, d.location_id) IN (SELECT (snapshot_date, location_id) FROM old)
