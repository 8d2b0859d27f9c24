-- The 2025-11-01 snapshot with zone 1's borough overridden, plus one added zone.
SELECT LocationID AS location_id, CASE WHEN LocationID = 1 THEN 'NEWARK AIRPORT' ELSE Borough END AS borough,
       Zone AS zone, service_zone
FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'
UNION ALL
SELECT 999, 'New Borough', 'New Zone', 'New Service Zone'
