-- Auth ids with starts but no finish, or finishes but no start (DuckDB dialect).
SELECT auth_id, CASE WHEN finishes = 0 THEN 'no_finish' ELSE 'no_start' END AS side, starts + finishes + others AS lines
FROM line_counts WHERE (starts > 0 AND finishes = 0) OR (finishes > 0 AND starts = 0)
