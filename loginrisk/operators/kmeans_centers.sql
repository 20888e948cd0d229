-- Two clusters per user and feature: centre, size and range (DuckDB dialect).
SELECT user_id, feature, cluster, avg(value) AS center, count(*) AS size, min(value) AS min_value, max(value) AS max_value
FROM kmeans_rows GROUP BY ALL
