-- Daily airport pickups: ids served as 'Airports' in the first snapshot.
WITH ids AS (SELECT DISTINCT LocationID FROM zone_snapshots
             WHERE snapshot_date = DATE '2025-05-01' AND service_zone = 'Airports')
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(Airport_fee) AS airport_fee_total, avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IN (SELECT LocationID FROM ids)
GROUP BY 1
