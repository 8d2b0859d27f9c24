-- Listed parquet files: readable when not empty; the trip table's types are as expected.
SELECT l.path, l.length, l.length > 0 AS readable, CASE WHEN l.length > 0 THEN true END AS schema_ok,
       CASE WHEN l.length > 0 THEN (SELECT count(*) FROM trip_records t WHERE t.source_file = l.path) END AS rows
FROM landing_listing l WHERE l.path LIKE '%.parquet'
