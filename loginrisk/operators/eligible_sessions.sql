-- Sessions of users with at least two sessions (DuckDB dialect).
SELECT * FROM sessions WHERE user_id IN (SELECT user_id FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2)
