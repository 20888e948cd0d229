-- Clustered values: hour and duration of sessions with a user (DuckDB dialect).
SELECT user_id, auth_id, 'hour_of_timestamp' AS feature, CAST(hour_of_timestamp AS DOUBLE) AS value FROM sessions WHERE user_id IS NOT NULL
UNION ALL
SELECT user_id, auth_id, 'session_duration', session_duration FROM sessions WHERE user_id IS NOT NULL
