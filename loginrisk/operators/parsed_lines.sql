-- Lines that may join a session, with their parsed fields (DuckDB dialect).
WITH l AS (
  SELECT line_id, user_id, message,
         CASE WHEN regexp_full_match(log_timestamp, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4} @ [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(log_timestamp, '%b %d, %Y @ %H:%M:%S.%g') END AS ts,
         nullif(regexp_extract(message, 'auth\s+([A-Za-z0-9]+)', 1), '') AS auth_id,
         CASE WHEN message IS NULL THEN 'other'
              WHEN contains(lower(message), 'start') THEN 'start'
              WHEN contains(lower(message), 'finish') THEN 'finish' ELSE 'other' END AS line_type
  FROM auth_log_lines
  WHERE NOT coalesce(contains(message, 'I <query>'), false)
)
SELECT * FROM l
