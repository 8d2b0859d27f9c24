-- Every landed row, twice.
SELECT * FROM trip_records UNION ALL SELECT * FROM trip_records
