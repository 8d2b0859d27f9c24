-- Rows, distinct rows and repeats per landed file.
SELECT source_file, count(*) AS rows, count(DISTINCT t) AS distinct_rows, count(*) - count(DISTINCT t) AS repeated_rows
FROM (SELECT source_file, trip_records AS t FROM trip_records) GROUP BY 1
