-- Sessions beyond the 95th-percentile distance to the nearer centre (DuckDB dialect).
WITH c AS (SELECT user_id, feature, max(center) FILTER (WHERE cluster = 0) AS c0, max(center) FILTER (WHERE cluster = 1) AS c1
           FROM (SELECT user_id, feature, cluster, avg(value) AS center FROM kmeans_rows GROUP BY ALL) GROUP BY ALL),
d AS (SELECT v.*, least(abs(v.value - c.c0), abs(v.value - c.c1)) AS distance FROM kmeans_rows v JOIN c USING (user_id, feature)),
t AS (SELECT user_id, feature, quantile_cont(distance, 0.95) AS threshold FROM d GROUP BY ALL)
SELECT user_id, feature, auth_id, value, distance, threshold FROM d JOIN t USING (user_id, feature) WHERE distance > threshold
