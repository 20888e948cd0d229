-- Accuracy and anomaly-class precision, recall and F1 per detector (DuckDB dialect).
WITH c AS (SELECT * FROM confusion WHERE is_defined),
f AS (SELECT detector, (tp + tn) / (tp + fn + fp + tn) AS accuracy,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p, coalesce(tp / nullif(tp + fn, 0), 0) AS r FROM c)
SELECT detector, accuracy, p AS precision, r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM f
