-- The dimension in force at 2025-02-01 00:00 UTC.
SELECT * FROM zone_history
WHERE effective_date <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-02-01 00:00:00+00')
