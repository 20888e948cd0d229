-- Latest verdict per detector and action (DuckDB dialect).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY detector, auth_id ORDER BY scored_at DESC, verdict_id DESC) AS rn
  FROM past_verdicts) WHERE rn = 1
