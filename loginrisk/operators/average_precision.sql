-- Average precision of each detector's severity ranking (DuckDB dialect).
SELECT detector, sum((recall - coalesce(prev, 0)) * precision) AS average_precision FROM (
  SELECT *, lag(recall) OVER (PARTITION BY detector ORDER BY threshold DESC) AS prev
  FROM pr_curve WHERE threshold IS NOT NULL) GROUP BY detector
