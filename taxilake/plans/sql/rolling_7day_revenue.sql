-- Every date of the backfill months with trailing seven-day totals.
WITH days AS (SELECT CAST(d AS DATE) AS pickup_date
              FROM generate_series(DATE '2025-05-01', DATE '2025-10-31', INTERVAL 1 DAY) AS s(d)),
     daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
                      coalesce(sum(total_amount), 0.0) AS revenue
               FROM trip_records
               WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01' AND tpep_pickup_datetime < TIMESTAMP '2025-11-01'
               GROUP BY 1),
     per_day AS (SELECT d.pickup_date, coalesce(trips, 0) AS trips, coalesce(revenue, 0.0) AS revenue
                 FROM days d LEFT JOIN daily USING (pickup_date))
SELECT a.pickup_date, a.trips, a.revenue, sum(b.trips) AS trips_7d, sum(b.revenue) AS revenue_7d
FROM per_day a JOIN per_day b ON b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2, 3
