-- Novelty flags of each pending action against its user's past sessions (DuckDB dialect).
WITH s AS (SELECT * FROM sessions WHERE user_id IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM s)
SELECT a.action_id, a.user_id, a.auth_id, u.user_id IS NOT NULL AS known_user,
       CASE WHEN u.user_id IS NOT NULL AND a.phone_versions IS NOT NULL
            THEN NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = a.user_id AND s.phone_versions = a.phone_versions) END AS new_device,
       CASE WHEN u.user_id IS NOT NULL AND a.location_or_ip IS NOT NULL
            THEN NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = a.user_id AND s.location_or_ip = a.location_or_ip) END AS new_location,
       CASE WHEN u.user_id IS NOT NULL AND a.hour_of_timestamp IS NOT NULL
            THEN NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = a.user_id AND s.hour_of_timestamp = a.hour_of_timestamp) END AS new_hour
FROM pending_actions a LEFT JOIN u ON u.user_id = a.user_id
