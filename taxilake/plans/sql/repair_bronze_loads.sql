-- What each landed or loaded file needs, and its rows in bronze before and after: loads times its rows, then once if it is landed.
WITH rows AS (SELECT source_file, count(*) AS n FROM trip_records GROUP BY source_file),
loaded AS (SELECT source_file, count(*) AS loads, max(processed_timestamp) AS last_load FROM ingested_files GROUP BY source_file),
landed AS (SELECT path AS source_file, max(modification_time) AS published FROM landing_listing WHERE path LIKE '%.parquet' AND length > 0 GROUP BY path)
SELECT source_file, coalesce(loads, 0) AS loads,
       CASE WHEN published IS NULL THEN 'gone' WHEN last_load IS NULL THEN 'load' WHEN published > last_load THEN 'reload'
            WHEN loads > 1 THEN 'drop copies' ELSE 'keep' END AS action,
       coalesce(loads, 0) * coalesce(n, 0) AS rows_before,
       CASE WHEN published IS NULL THEN loads ELSE 1 END * coalesce(n, 0) AS rows_after
FROM landed FULL JOIN loaded USING (source_file) LEFT JOIN rows USING (source_file)
