-- Flagged actions per detector and day (DuckDB dialect).
SELECT detector, CAST(ts AS DATE) AS day, count(*) AS flagged FROM current_verdicts
WHERE prediction IN ('need_second_check', 'invalid') GROUP BY ALL
