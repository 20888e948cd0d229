-- Brute-force mean silhouette per user and feature (DuckDB dialect).
WITH pr AS (
  SELECT a.user_id, a.feature, a.auth_id, a.cluster,
         sum(abs(a.value - b.value)) FILTER (WHERE a.cluster = b.cluster) AS same_sum,
         count(*) FILTER (WHERE a.cluster = b.cluster) - 1 AS same_n,
         avg(abs(a.value - b.value)) FILTER (WHERE a.cluster <> b.cluster) AS bdist
  FROM kmeans_rows a JOIN kmeans_rows b USING (user_id, feature) GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN same_n = 0 THEN 0.0
                 ELSE (bdist - same_sum / same_n) / greatest(same_sum / same_n, bdist) END AS s FROM pr
)
SELECT user_id, feature, avg(s) AS silhouette, 100 * avg(s) AS quality FROM s GROUP BY ALL
