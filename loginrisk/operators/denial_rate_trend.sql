-- Denial rate per user overall and per calendar month (DuckDB dialect).
SELECT user_id, NULL::DATE AS month, count(*) AS sessions, count(*) FILTER (WHERE is_denied) / count(*) AS denial_rate
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT user_id, CAST(date_trunc('month', ts) AS DATE), count(*), count(*) FILTER (WHERE is_denied) / count(*)
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id, CAST(date_trunc('month', ts) AS DATE)
