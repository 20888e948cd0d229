-- Precision and recall per detector at each severity level, plus the end point (DuckDB dialect).
WITH m AS (SELECT detector, is_denied, CASE prediction WHEN 'valid' THEN 0.0 WHEN 'need_second_check' THEN 0.5 ELSE 1.0 END AS lvl FROM metric_rows),
t AS (SELECT detector, count(*) FILTER (WHERE is_denied) AS td FROM m GROUP BY detector
      HAVING count(*) FILTER (WHERE is_denied) > 0 AND count(*) FILTER (WHERE NOT is_denied) > 0),
l AS (SELECT DISTINCT detector, lvl FROM m)
SELECT l.detector, l.lvl AS threshold,
       count(*) FILTER (WHERE m.is_denied) / count(*) AS precision,
       count(*) FILTER (WHERE m.is_denied) / max(t.td) AS recall
FROM l JOIN t USING (detector) JOIN m ON m.detector = l.detector AND m.lvl >= l.lvl GROUP BY l.detector, l.lvl
UNION ALL SELECT detector, NULL, 1.0, 0.0 FROM t
