-- Histogram series rows of scored sessions (DuckDB dialect).
SELECT detector, user_id, 'session_duration' AS feature, 'all' AS subset, session_duration AS value FROM metric_rows
UNION ALL SELECT detector, user_id, 'hour_of_timestamp', 'all', CAST(hour_of_timestamp AS DOUBLE) FROM metric_rows
UNION ALL SELECT detector, user_id, 'session_duration', 'normal', session_duration FROM metric_rows WHERE prediction = 'valid'
UNION ALL SELECT detector, user_id, 'session_duration', 'anomalous', session_duration FROM metric_rows WHERE prediction <> 'valid'
UNION ALL SELECT detector, user_id, 'hour_of_timestamp', 'anomalous', CAST(hour_of_timestamp AS DOUBLE) FROM metric_rows WHERE prediction <> 'valid'
