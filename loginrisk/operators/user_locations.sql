-- Distinct locations per user in first-seen order (DuckDB dialect).
WITH s AS (SELECT * FROM sessions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, location_or_ip, arg_min(auth_id, (ts, auth_id)) AS a, min(ts) AS first_seen, count(*) AS sessions
      FROM s GROUP BY user_id, location_or_ip)
SELECT user_id, location_or_ip,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY first_seen, a) AS INTEGER) AS position,
       first_seen, sessions
FROM f
