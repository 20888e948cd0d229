-- Brute-force optimal two-cluster split of each user's values (DuckDB dialect).
WITH cuts AS (
  SELECT DISTINCT v.user_id, v.feature, v.value AS cut FROM cluster_values v
  WHERE v.value < (SELECT max(value) FROM cluster_values w WHERE w.user_id = v.user_id AND w.feature = v.feature)
), sse AS (
  SELECT c.user_id, c.feature, c.cut, count(*) FILTER (WHERE v.value <= c.cut) AS below,
         coalesce(var_pop(v.value) FILTER (WHERE v.value <= c.cut) * count(*) FILTER (WHERE v.value <= c.cut), 0)
       + coalesce(var_pop(v.value) FILTER (WHERE v.value > c.cut) * count(*) FILTER (WHERE v.value > c.cut), 0) AS cost
  FROM cuts c JOIN cluster_values v USING (user_id, feature) GROUP BY ALL
), best AS (SELECT user_id, feature, arg_min(cut, (round(cost / whole * 1e12), below)) AS cut
    FROM (SELECT *, greatest(max(cost) OVER (PARTITION BY user_id, feature), 1e-300) AS whole FROM sse) GROUP BY ALL)
SELECT v.*, CASE WHEN v.value <= b.cut THEN 0 ELSE 1 END AS cluster FROM cluster_values v JOIN best b USING (user_id, feature)
