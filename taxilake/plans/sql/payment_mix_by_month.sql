-- Trips, amounts and tips per payment label and month, with the month's share.
WITH g AS (
  SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
         CASE payment_type WHEN 0 THEN 'Flex Fare trip' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
              WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
              ELSE 'Unknown' END AS payment_type,
         count(*) AS trips, sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount
  FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT year_month, payment_type, trips, total_amount, tip_amount,
       trips / sum(trips) OVER (PARTITION BY year_month) AS trip_share FROM g
