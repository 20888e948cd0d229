-- Bin layout of each histogram series (DuckDB dialect).
WITH s AS (
  SELECT detector, user_id, feature, subset, count(*) AS n, min(value) AS vmin, max(value) AS vmax,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, stddev_samp(value) AS sd
  FROM series_data WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN vmax = vmin THEN 1
               ELSE CAST(ceil((vmax - vmin) / CASE WHEN iqr > 0 THEN least((vmax - vmin) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3))
                                                   ELSE (vmax - vmin) / (log2(n) + 1) END) AS INTEGER) END AS bins,
       CASE WHEN vmax = vmin THEN vmin - 0.5 ELSE vmin END AS lo, CASE WHEN vmax = vmin THEN vmax + 0.5 ELSE vmax END AS hi
FROM s
