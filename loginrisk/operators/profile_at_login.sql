-- Each session with its user's profile over the sessions finished before it began (DuckDB dialect).
WITH s AS (
  SELECT *, greatest(ts, ts + to_milliseconds(CAST(round(session_duration * 1000) AS BIGINT))) AS known_at
  FROM sessions WHERE user_id IS NOT NULL
)
SELECT a.auth_id, a.user_id, a.ts, count(k.auth_id) AS known_sessions, avg(k.hour_of_timestamp) AS average_login_hour,
       stddev_samp(k.hour_of_timestamp) AS login_hour_std_dev, count(DISTINCT k.phone_versions) AS device_changes,
       count(*) FILTER (WHERE k.is_denied) / nullif(count(k.auth_id), 0) AS denial_rate,
       avg(k.session_duration) AS average_session_duration, stddev_samp(k.session_duration) AS session_duration_std_dev,
       CAST(coalesce(sum(k.ios_sum), 0) AS BIGINT) AS total_ios_actions,
       CAST(coalesce(sum(k.android_sum), 0) AS BIGINT) AS total_android_actions,
       a.phone_versions IS NOT NULL AND count(*) FILTER (WHERE k.phone_versions = a.phone_versions) = 0 AS new_device,
       a.location_or_ip IS NOT NULL AND count(*) FILTER (WHERE k.location_or_ip = a.location_or_ip) = 0 AS new_location
FROM s a LEFT JOIN s k ON k.user_id = a.user_id AND k.known_at < a.ts
GROUP BY a.auth_id, a.user_id, a.ts, a.phone_versions, a.location_or_ip
