-- The 2025-10-01 lookup as written and read back: unchanged.
SELECT LocationID, Borough, Zone, service_zone FROM zone_snapshots WHERE snapshot_date = DATE '2025-10-01'
