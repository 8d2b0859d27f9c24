-- Monthly trips per vendor label with the previous calendar month's trips.
WITH g AS (
  SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
              WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor,
         strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT a.vendor, a.year_month, a.trips, b.trips AS prev_trips,
       100.0 * (a.trips - b.trips) / b.trips AS change_pct
FROM g a LEFT JOIN g b ON a.vendor = b.vendor
 AND b.year_month = strftime(CAST(a.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
