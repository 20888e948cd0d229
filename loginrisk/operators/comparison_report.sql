-- One summary row per configured detector (DuckDB dialect).
WITH cov AS (SELECT detector, count(DISTINCT user_id) AS users FROM current_verdicts GROUP BY detector),
perf AS (SELECT detector, (tp + tn) / (tp + fn + fp + tn) AS accuracy,
                coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r FROM confusion WHERE is_defined),
ap AS (SELECT detector, sum((recall - coalesce(prev, 0)) * precision) AS average_precision FROM (
         SELECT *, lag(recall) OVER (PARTITION BY detector ORDER BY threshold DESC) AS prev FROM pr_curve WHERE threshold IS NOT NULL)
       GROUP BY detector),
days AS (SELECT detector, count(DISTINCT CAST(ts AS DATE)) AS flagged_days FROM current_verdicts
         WHERE prediction IN ('need_second_check', 'invalid') GROUP BY detector)
SELECT s.detector, coalesce(cov.users, 0) AS users, coalesce(c.tp + c.fn + c.fp + c.tn, 0) AS metric_rows,
       perf.accuracy, CASE WHEN perf.detector IS NOT NULL THEN coalesce(2 * p * r / nullif(p + r, 0), 0) END AS anomaly_f1, ap.average_precision,
       coalesce(days.flagged_days, 0) AS flagged_days
FROM settings s LEFT JOIN cov USING (detector) LEFT JOIN confusion c USING (detector)
LEFT JOIN perf USING (detector) LEFT JOIN ap USING (detector) LEFT JOIN days USING (detector)
