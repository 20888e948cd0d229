-- Non-null categories per user and categorical feature (DuckDB dialect).
WITH t AS (SELECT user_id, count(*) AS n FROM eligible GROUP BY user_id),
c AS (SELECT user_id, 'phone_versions' AS feature, phone_versions AS category FROM eligible WHERE phone_versions IS NOT NULL
      UNION ALL SELECT user_id, 'location_or_ip', location_or_ip FROM eligible WHERE location_or_ip IS NOT NULL),
g AS (SELECT user_id, feature, category, count(*) AS sessions FROM c GROUP BY ALL)
SELECT g.user_id, feature, category, sessions, sessions / n AS share,
       CAST(row_number() OVER (PARTITION BY g.user_id, feature ORDER BY encode(category)) AS INTEGER) AS position
FROM g JOIN t USING (user_id)
