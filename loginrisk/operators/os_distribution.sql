-- iOS and Android sessions per user, as shares of the two (DuckDB dialect).
WITH t AS (SELECT user_id, CAST(sum(ios_sum) AS BIGINT) AS i, CAST(sum(android_sum) AS BIGINT) AS a
           FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, 'iOS' AS os, i AS sessions, CASE WHEN i + a > 0 THEN 100.0 * i / (i + a) END AS pct FROM t
UNION ALL
SELECT user_id, 'Android', a, CASE WHEN i + a > 0 THEN 100.0 * a / (i + a) END FROM t
