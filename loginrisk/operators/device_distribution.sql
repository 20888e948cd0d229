-- Sessions per device per user with the share of all the user's sessions (DuckDB dialect).
WITH c AS (SELECT user_id, phone_versions, count(*) AS sessions FROM sessions WHERE user_id IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(sessions) OVER (PARTITION BY user_id) AS total FROM c)
SELECT user_id, phone_versions AS device, sessions, 100.0 * sessions / total AS pct,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY sessions DESC, phone_versions) AS INTEGER) AS rank
FROM t WHERE phone_versions IS NOT NULL
