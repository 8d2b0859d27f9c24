-- Ids with no open version, several open versions, overlapping versions or backward periods.
WITH d AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, location_id, epoch_us(effective_date) AS s,
         coalesce(epoch_us(end_date), 9223372036854775807) AS e, end_date IS NULL AS o
  FROM zone_history WHERE location_id IS NOT NULL),
ids AS (SELECT location_id, count(*) AS n, count(*) FILTER (WHERE o) AS n_open,
               count(*) FILTER (WHERE e <= s) AS n_bad FROM d GROUP BY 1),
ov AS (SELECT a.location_id, count(*) AS n FROM d a
       WHERE a.e > a.s AND EXISTS (SELECT 1 FROM d b WHERE b.location_id = a.location_id AND b.rid <> a.rid
                                     AND b.e > b.s AND a.s < b.e AND b.s < a.e)
       GROUP BY 1)
SELECT location_id, 'no_open_version' AS issue, n AS rows FROM ids WHERE n_open = 0
UNION ALL SELECT location_id, 'several_open_versions', n_open FROM ids WHERE n_open >= 2
UNION ALL SELECT location_id, 'overlapping_versions', n FROM ov
UNION ALL SELECT location_id, 'ends_before_start', n_bad FROM ids WHERE n_bad > 0
