-- Per-user login summary (DuckDB dialect).
WITH s AS (
  SELECT *, CASE WHEN phone_type = 'iOS' THEN regexp_extract(fm, '(iOS [0-9]+(\.[0-9]+)*)', 1)
                 WHEN phone_type = 'Android' THEN regexp_extract(fm, '(Android [0-9]+(\.[0-9]+)*)', 1) END AS osv
  FROM sessions_with_message WHERE user_id IS NOT NULL
), b AS (
  SELECT user_id, avg(session_duration) AS avg_start_finish_login_time_seconds, avg(hour_of_timestamp) AS avg_hour_of_login,
         CAST(sum(android_sum) AS BIGINT) AS login_with_android, CAST(sum(ios_sum) AS BIGINT) AS login_with_iOS
  FROM s GROUP BY user_id
), d AS (
  SELECT user_id, arg_min(phone_versions, (-c, phone_versions)) AS most_common_device
  FROM (SELECT user_id, phone_versions, count(*) AS c FROM s WHERE phone_versions IS NOT NULL GROUP BY ALL) GROUP BY user_id
), o AS (
  SELECT user_id, arg_min(osv, (-c, osv)) AS os_used
  FROM (SELECT user_id, osv, count(*) AS c FROM s WHERE nullif(osv, '') IS NOT NULL GROUP BY ALL) GROUP BY user_id
)
SELECT user_id, avg_start_finish_login_time_seconds, avg_hour_of_login, most_common_device, os_used,
       login_with_android, login_with_iOS, login_with_android + login_with_iOS AS num_logins
FROM b LEFT JOIN d USING (user_id) LEFT JOIN o USING (user_id)
