-- Every landed row, as often as it landed.
SELECT * FROM trip_records
