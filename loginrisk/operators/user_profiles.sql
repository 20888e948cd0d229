-- Per-user behaviour profile over sessions with a user (DuckDB dialect).
WITH s AS (SELECT * FROM sessions WHERE user_id IS NOT NULL),
b AS (
  SELECT user_id, avg(hour_of_timestamp) AS average_login_hour, stddev_samp(hour_of_timestamp) AS login_hour_std_dev,
         CAST(sum(ios_sum) AS BIGINT) AS total_ios_actions, CAST(sum(android_sum) AS BIGINT) AS total_android_actions,
         count(*) FILTER (WHERE is_denied) / count(*) AS denial_rate,
         avg(session_duration) AS average_session_duration, stddev_samp(session_duration) AS session_duration_std_dev
  FROM s GROUP BY user_id
), l AS (
  SELECT user_id, location_or_ip, min(ts) AS t, min(auth_id) FILTER (WHERE ts = t0) AS a
  FROM (SELECT *, min(ts) OVER (PARTITION BY user_id, location_or_ip) AS t0 FROM s) GROUP BY ALL
), d AS (
  SELECT user_id, phone_versions, min(ts) AS t, min(auth_id) FILTER (WHERE ts = t0) AS a
  FROM (SELECT *, min(ts) OVER (PARTITION BY user_id, phone_versions) AS t0 FROM s) GROUP BY ALL
), ll AS (SELECT user_id, list(location_or_ip ORDER BY t, a) AS locations FROM l GROUP BY user_id),
dl AS (SELECT user_id, CAST(count(phone_versions) AS BIGINT) AS device_changes,
              list(phone_versions ORDER BY t, a) AS device_list FROM d GROUP BY user_id)
SELECT b.user_id, average_login_hour, login_hour_std_dev, device_changes, total_ios_actions, total_android_actions,
       denial_rate, average_session_duration, session_duration_std_dev, locations, device_list
FROM b JOIN ll USING (user_id) JOIN dl USING (user_id)
