-- One row per pending action: the earliest arrival (DuckDB dialect).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY action_id ORDER BY received_at) AS rn FROM pending_logins) WHERE rn = 1
