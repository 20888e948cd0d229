-- Histogram bins of each series, empty bins included (DuckDB dialect).
WITH b AS (
  SELECT d.detector, d.user_id, d.feature, d.subset,
         least(CAST(floor((d.value - l.lo) * l.bins / (l.hi - l.lo)) AS INTEGER) + 1, l.bins) AS bin, count(*) AS c
  FROM series_data d JOIN series_layout_rel l USING (detector, user_id, feature, subset) WHERE d.value IS NOT NULL GROUP BY ALL
), g AS (SELECT l.*, CAST(i AS INTEGER) AS bin FROM series_layout_rel l, range(1, l.bins + 1) t(i))
SELECT g.detector, g.user_id, g.feature, g.subset, g.bin, lo + (g.bin - 1) * (hi - lo) / bins AS lower,
       lo + g.bin * (hi - lo) / bins AS upper, coalesce(b.c, 0) AS count
FROM g LEFT JOIN b USING (detector, user_id, feature, subset, bin)
