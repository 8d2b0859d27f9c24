-- Pairs of trips on one route with pickups at most five minutes apart: neighbours in unbroken runs.
WITH t AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup FROM (SELECT DISTINCT * FROM trip_records)
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), b AS (
  SELECT *, CASE WHEN pickup - lag(pickup) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins FROM t
  WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY pickup)
), r AS (
  SELECT *, sum(begins) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS run FROM b
), n AS (SELECT PULocationID, DOLocationID, run, count(*) AS trips FROM r GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_rides
FROM n GROUP BY ALL
