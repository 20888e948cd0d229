-- Denied versus flagged counts per detector (DuckDB dialect).
SELECT detector,
       count(*) FILTER (WHERE is_denied AND prediction <> 'valid') AS tp,
       count(*) FILTER (WHERE is_denied AND prediction = 'valid') AS fn,
       count(*) FILTER (WHERE NOT is_denied AND prediction <> 'valid') AS fp,
       count(*) FILTER (WHERE NOT is_denied AND prediction = 'valid') AS tn,
       count(*) FILTER (WHERE is_denied) > 0 AND count(*) FILTER (WHERE NOT is_denied) > 0
         AND count(*) FILTER (WHERE prediction <> 'valid') > 0 AND count(*) FILTER (WHERE prediction = 'valid') > 0 AS is_defined
FROM metric_rows GROUP BY detector
