-- Every landed trip with its pickup month.
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month FROM trip_records
