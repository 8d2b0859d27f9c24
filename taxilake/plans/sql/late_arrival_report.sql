-- Per landed file, pickups before, after or outside its delivery month.
SELECT source_file, nullif(regexp_extract(source_file, '(?:^|/)trips/(\d{4}-\d{2})/', 1), '') AS file_month,
       count(*) AS rows,
       count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') < file_month) AS pickup_before,
       count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') > file_month) AS pickup_after,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS pickup_null
FROM trip_records GROUP BY 1, 2
