-- Card trips, share with a tip and mean tip percentage per pickup hour and borough.
WITH z AS (SELECT DISTINCT LocationID, Borough AS borough FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01')
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, borough, count(*) AS card_trips,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       avg(100 * coalesce(tip_amount, 0) / fare_amount) FILTER (WHERE fare_amount > 0) AS mean_tip_pct
FROM trip_records LEFT JOIN z ON PULocationID = LocationID
WHERE payment_type = 1 AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
