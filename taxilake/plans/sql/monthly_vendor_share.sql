-- Trips, revenue and share of the month's trips per vendor label.
WITH g AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
         CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
              WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor,
         count(*) AS trips, sum(total_amount) AS revenue
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, vendor, trips, revenue, trips / sum(trips) OVER (PARTITION BY year_month) AS trip_share FROM g
