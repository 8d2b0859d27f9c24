-- Landed rows per pickup month, NULL month first.
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_records
FROM trip_records GROUP BY 1 ORDER BY 1 NULLS FIRST
