-- Rounded daily summary of the backfill window, exact in whole cents.
WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, passenger_count,
         CAST(round(trip_distance * 100) AS BIGINT) AS dist_c,
         CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
         CAST(round(total_amount * 100) AS BIGINT) AS total_c
  FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00'
    AND tpep_dropoff_datetime < TIMESTAMP '2025-11-01 00:00:00'
), g AS (
  SELECT pickup_date, count(*) AS total_trips,
         sum(passenger_count) AS sp, count(passenger_count) AS np,
         sum(dist_c) AS sd, count(dist_c) AS nd, sum(fare_c) AS sf, count(fare_c) AS nf,
         max(fare_c) AS mx, min(fare_c) AS mn, sum(total_c) AS st
  FROM t GROUP BY pickup_date
)
SELECT pickup_date, total_trips,
       CASE WHEN np > 0 THEN sign(sp) * ((abs(sp) * 20 + np) // (2 * np)) / 1e1 END AS avg_passenger_per_trip,
       CASE WHEN nd > 0 THEN sign(sd) * ((abs(sd) * 2 + 10 * nd) // (20 * nd)) / 1e1 END AS avg_distance_per_trip,
       CASE WHEN nf > 0 THEN sign(sf) * ((abs(sf) * 2 + nf) // (2 * nf)) / 1e2 END AS avg_fare_per_trip,
       mx / 1e2 AS max_fare, mn / 1e2 AS min_fare, st / 1e2 AS total_revenue
FROM g
