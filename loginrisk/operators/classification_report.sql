-- Per-class precision, recall, F1 and support with averages (DuckDB dialect).
WITH c AS (SELECT * FROM confusion WHERE is_defined),
f AS (
  SELECT detector, tp + fn + fp + tn AS total, (tp + tn) / (tp + fn + fp + tn) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0) AS pa, coalesce(tp / nullif(tp + fn, 0), 0) AS ra, tp + fn AS sa,
         coalesce(tn / nullif(tn + fn, 0), 0) AS pn, coalesce(tn / nullif(tn + fp, 0), 0) AS rn, tn + fp AS sn
  FROM c
), g AS (SELECT *, coalesce(2 * pa * ra / nullif(pa + ra, 0), 0) AS fa, coalesce(2 * pn * rn / nullif(pn + rn, 0), 0) AS fnn FROM f)
SELECT detector, 'anomaly' AS class, pa AS precision, ra AS recall, fa AS f1, sa AS support, accuracy FROM g
UNION ALL SELECT detector, 'normal', pn, rn, fnn, sn, accuracy FROM g
UNION ALL SELECT detector, 'macro avg', (pa + pn) / 2, (ra + rn) / 2, (fa + fnn) / 2, total, accuracy FROM g
UNION ALL SELECT detector, 'weighted avg', (pa * sa + pn * sn) / total, (ra * sa + rn * sn) / total,
                 (fa * sa + fnn * sn) / total, total, accuracy FROM g
