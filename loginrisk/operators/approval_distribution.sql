-- Denied and not-denied sessions per user with shares (DuckDB dialect).
WITH t AS (SELECT user_id, count(*) FILTER (WHERE is_denied) AS d, count(*) AS n
           FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, 'denied' AS status, d AS sessions, 100.0 * d / n AS pct FROM t
UNION ALL SELECT user_id, 'approved', n - d, 100.0 * (n - d) / n FROM t
