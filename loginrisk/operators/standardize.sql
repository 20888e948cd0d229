-- Per-user mean and scale of every model input column (DuckDB dialect).
WITH f AS (SELECT * FROM session_features_rel WHERE feature NOT IN ('phone_versions', 'location_or_ip')),
n AS (SELECT user_id, count(*) AS n FROM eligible GROUP BY user_id)
SELECT f.user_id, feature, NULL::VARCHAR AS category, n.n, avg(num) AS mean,
       CASE WHEN stddev_pop(num) = 0 THEN 1.0 ELSE stddev_pop(num) END AS scale
FROM f JOIN n USING (user_id) GROUP BY f.user_id, feature, n.n
UNION ALL
SELECT v.user_id, feature, category, n.n, share, CASE WHEN share >= 1 THEN 1.0 ELSE sqrt(share * (1 - share)) END
FROM vocabulary v JOIN n USING (user_id)
