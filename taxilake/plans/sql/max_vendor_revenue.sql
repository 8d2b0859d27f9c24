-- The largest per-vendor revenue, without the vendor.
WITH z AS (SELECT LocationID, Borough FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01'),
     c AS (SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
                       WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor,
                  PULocationID, DOLocationID, total_amount
           FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00'
             AND tpep_dropoff_datetime < TIMESTAMP '2025-11-01 00:00:00'),
     e AS (SELECT c.vendor, c.total_amount, p.Borough AS pu_borough, d.Borough AS do_borough
           FROM c LEFT JOIN z p ON p.LocationID = c.PULocationID LEFT JOIN z d ON d.LocationID = c.DOLocationID)
SELECT max(revenue) AS max_revenue FROM (
  SELECT vendor, sum(CAST(round(total_amount * 100) AS BIGINT)) / 1e2 AS revenue FROM e GROUP BY 1)
