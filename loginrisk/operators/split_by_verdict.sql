-- Normal and anomalous scored actions (DuckDB dialect).
SELECT detector, auth_id, user_id, CASE WHEN prediction = 'valid' THEN 'normal' ELSE 'anomalous' END AS subset
FROM current_verdicts WHERE prediction IN ('valid', 'need_second_check', 'invalid')
