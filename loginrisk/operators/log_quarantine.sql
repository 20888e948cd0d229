-- Log lines with a missing or malformed timestamp or message (DuckDB dialect).
SELECT line_id, log_timestamp, message,
       CASE WHEN message IS NULL THEN 'null_message'
            WHEN log_timestamp IS NULL THEN 'null_timestamp' ELSE 'bad_timestamp' END AS reason
FROM auth_log_lines
WHERE NOT coalesce(contains(message, 'I <query>'), false)
  AND (message IS NULL OR log_timestamp IS NULL
       OR NOT regexp_full_match(log_timestamp, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4} @ [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
       OR try_strptime(log_timestamp, '%b %d, %Y @ %H:%M:%S.%g') IS NULL)
