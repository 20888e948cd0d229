-- Global approved and denied session counts and shares (DuckDB dialect).
SELECT count(*) AS total, count(*) FILTER (WHERE is_approved) AS approved, count(*) FILTER (WHERE is_denied) AS denied,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_approved) / count(*) END AS approved_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_denied) / count(*) END AS denied_pct
FROM sessions
