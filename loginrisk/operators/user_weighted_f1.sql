-- Support-weighted F1 per detector and user (DuckDB dialect).
WITH c AS (
  SELECT detector, user_id,
         count(*) FILTER (WHERE is_denied AND prediction <> 'valid') AS tp, count(*) FILTER (WHERE is_denied AND prediction = 'valid') AS fn,
         count(*) FILTER (WHERE NOT is_denied AND prediction <> 'valid') AS fp, count(*) FILTER (WHERE NOT is_denied AND prediction = 'valid') AS tn,
         avg(session_duration) AS mean_duration, count(*) AS actions
  FROM metric_rows GROUP BY ALL
), f AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pa, coalesce(tp / nullif(tp + fn, 0), 0) AS ra,
            coalesce(tn / nullif(tn + fn, 0), 0) AS pn, coalesce(tn / nullif(tn + fp, 0), 0) AS rn FROM c
)
SELECT detector, user_id,
       ((tp + fn) * coalesce(2 * pa * ra / nullif(pa + ra, 0), 0) + (tn + fp) * coalesce(2 * pn * rn / nullif(pn + rn, 0), 0)) / actions AS weighted_f1,
       mean_duration, actions
FROM f
