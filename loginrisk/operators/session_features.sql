-- Seven long-form model inputs per session of eligible users (DuckDB dialect).
SELECT user_id, auth_id, 'hour_of_timestamp' AS feature, coalesce(CAST(hour_of_timestamp AS DOUBLE), 0) AS num, NULL::VARCHAR AS cat FROM eligible
UNION ALL SELECT user_id, auth_id, 'ios_sum', coalesce(CAST(ios_sum AS DOUBLE), 0), NULL FROM eligible
UNION ALL SELECT user_id, auth_id, 'android_sum', coalesce(CAST(android_sum AS DOUBLE), 0), NULL FROM eligible
UNION ALL SELECT user_id, auth_id, 'is_denied', coalesce(CAST(is_denied AS DOUBLE), 0), NULL FROM eligible
UNION ALL SELECT user_id, auth_id, 'session_duration', CASE WHEN session_duration IS NULL OR isnan(session_duration) THEN 0 ELSE session_duration END, NULL FROM eligible
UNION ALL SELECT user_id, auth_id, 'phone_versions', NULL, phone_versions FROM eligible
UNION ALL SELECT user_id, auth_id, 'location_or_ip', NULL, location_or_ip FROM eligible
