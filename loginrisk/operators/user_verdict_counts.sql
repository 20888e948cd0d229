-- Verdict counts per detector and user (DuckDB dialect).
SELECT detector, user_id, count(*) AS total,
       count(*) FILTER (WHERE prediction IN ('need_second_check', 'invalid')) AS anomalous,
       count(*) FILTER (WHERE prediction = 'valid') AS valid,
       count(*) FILTER (WHERE prediction = 'need_second_check') AS need_second_check,
       count(*) FILTER (WHERE prediction = 'invalid') AS invalid,
       count(*) FILTER (WHERE prediction = 'error') AS error
FROM current_verdicts GROUP BY detector, user_id
