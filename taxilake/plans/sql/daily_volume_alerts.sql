-- Trips per vendor and date against the median of the same weekday in the four weeks before.
WITH t AS (
  SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00'
), s AS (
  SELECT v.VendorID, CAST(x.d AS DATE) AS pickup_date,
         (SELECT count(*) FROM t WHERE t.VendorID IS NOT DISTINCT FROM v.VendorID AND t.pickup_date = CAST(x.d AS DATE)) AS trips
  FROM (SELECT DISTINCT VendorID FROM t) v, generate_series(DATE '2025-05-01', DATE '2025-11-30', INTERVAL 1 DAY) x(d)
), e AS (
  SELECT a.VendorID, a.pickup_date, a.trips, CASE WHEN count(b.trips) = 4 THEN median(b.trips) END AS expected_trips
  FROM s a LEFT JOIN s b ON a.VendorID IS NOT DISTINCT FROM b.VendorID AND a.pickup_date - b.pickup_date IN (7, 14, 21, 28)
  GROUP BY ALL
)
SELECT VendorID, pickup_date, trips, expected_trips,
       CASE WHEN trips < expected_trips / 2 THEN 'low' WHEN trips > 2 * expected_trips THEN 'high' END AS alert
FROM e
