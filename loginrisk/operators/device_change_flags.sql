-- Device list and device-use flags per user (DuckDB dialect).
WITH s AS (SELECT user_id, auth_id, ts, phone_versions AS device FROM sessions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, device, min(ts) AS t, arg_min(auth_id, (ts, auth_id)) AS a, count(*) AS n FROM s GROUP BY ALL),
dl AS (SELECT user_id, list(device ORDER BY t, a) AS devices, count(*) AS n_devices FROM f GROUP BY user_id),
al AS (SELECT user_id, device, ts,
              lag(device) OVER (PARTITION BY user_id ORDER BY ts, auth_id) AS pd,
              lag(ts) OVER (PARTITION BY user_id ORDER BY ts, auth_id) AS pt FROM s),
r AS (SELECT user_id, coalesce(bool_or(device IS DISTINCT FROM pd AND date_diff('microsecond', pt, ts) < 3600000000), false) AS has_rapid_switch
      FROM al GROUP BY user_id),
k AS (SELECT s.* FROM s JOIN f ON s.user_id = f.user_id AND s.device IS NOT DISTINCT FROM f.device WHERE f.n >= 2),
kl AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, auth_id) AS pt FROM k),
c AS (SELECT user_id, bool_or(date_diff('microsecond', pt, ts) < 3600000000) AS close FROM kl GROUP BY user_id)
SELECT dl.user_id, devices, n_devices > 1 AND coalesce(close, false) AS is_suspicious, has_rapid_switch
FROM dl JOIN r USING (user_id) LEFT JOIN c USING (user_id)
