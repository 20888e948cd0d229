-- Session duration mean and sample spread per user (DuckDB dialect).
SELECT user_id, count(*) AS sessions, avg(session_duration) AS mean_duration, stddev_samp(session_duration) AS std_duration
FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id
