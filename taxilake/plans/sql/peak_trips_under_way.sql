-- Trips under way at every moment a trip begins or a date starts; the largest number per date.
WITH t AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
), s AS (
  SELECT CAST(a AS DATE) AS trip_date, a, b FROM t
  UNION ALL
  SELECT CAST(b AS DATE), date_trunc('day', b), b FROM t
  WHERE CAST(b AS DATE) > CAST(a AS DATE) AND b > date_trunc('day', b)
), n AS (
  SELECT m.trip_date, m.a AS peak_time, count(*) AS peak_trips
  FROM (SELECT DISTINCT trip_date, a FROM s) m JOIN s ON s.trip_date = m.trip_date AND s.a <= m.a AND m.a < s.b
  GROUP BY 1, 2
)
SELECT trip_date, peak_trips, peak_time FROM n
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY peak_trips DESC, peak_time) = 1
