-- Sessions with their finish message (fm): auth ids with exactly one start and one finish line (DuckDB dialect).
WITH l AS (
  SELECT user_id, message,
         CASE WHEN regexp_full_match(log_timestamp, '[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4} @ [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
              THEN try_strptime(log_timestamp, '%b %d, %Y @ %H:%M:%S.%g') END AS ts,
         nullif(regexp_extract(message, 'auth\s+([A-Za-z0-9]+)', 1), '') AS auth_id,
         CASE WHEN contains(lower(message), 'start') THEN 'start'
              WHEN contains(lower(message), 'finish') THEN 'finish' ELSE 'other' END AS line_type
  FROM auth_log_lines
  WHERE message IS NOT NULL AND NOT contains(message, 'I <query>')
), u AS (
  SELECT * FROM l WHERE ts IS NOT NULL AND auth_id IS NOT NULL
), k AS (
  SELECT auth_id FROM u GROUP BY auth_id
  HAVING count(*) = 2 AND count(*) FILTER (WHERE line_type = 'start') = 1
     AND count(*) FILTER (WHERE line_type = 'finish') = 1
), s AS (SELECT u.* FROM u JOIN k USING (auth_id) WHERE line_type = 'start'),
f AS (
  SELECT u.auth_id, u.ts, u.message,
         CASE WHEN contains(message, 'iOS') THEN 'iOS' WHEN contains(message, 'Android') THEN 'Android' END AS phone_type
  FROM u JOIN k USING (auth_id) WHERE line_type = 'finish'
)
SELECT s.auth_id, s.ts, s.user_id,
       CAST(CASE WHEN f.phone_type = 'Android' THEN 1 ELSE 0 END AS INTEGER) AS android_sum,
       CAST(CASE WHEN f.phone_type = 'iOS' THEN 1 ELSE 0 END AS INTEGER) AS ios_sum,
       contains(lower(f.message), 'denied') AS is_denied,
       contains(lower(f.message), 'approved') AS is_approved,
       coalesce(CASE WHEN regexp_matches(f.message, 'at (.*? \(\d{1,3}(?:\.\d{1,3}){3}\))')
                     THEN regexp_extract(f.message, 'at (.*? \(\d{1,3}(?:\.\d{1,3}){3}\))', 1) END,
                'ip: ' || CASE WHEN regexp_matches(f.message, 'ip: (null|\d{1,3}(?:\.\d{1,3}){3})')
                               THEN regexp_extract(f.message, 'ip: (null|\d{1,3}(?:\.\d{1,3}){3})', 1) END) AS location_or_ip,
       f.phone_type,
       CASE WHEN contains(f.message, 'Android')
            THEN CASE WHEN regexp_matches(f.message, 'Android \d+; (.*?),') THEN regexp_extract(f.message, 'Android \d+; (.*?),', 1) END
            ELSE CASE WHEN regexp_matches(f.message, 'iOS \d+(?:\.\d+)*;\s([^,)]+)') THEN regexp_extract(f.message, 'iOS \d+(?:\.\d+)*;\s([^,)]+)', 1) END END AS phone_versions,
       CAST(hour(s.ts) AS INTEGER) AS hour_of_timestamp,
       date_diff('microsecond', s.ts, f.ts) / 1e6 AS session_duration,
       f.message AS fm
FROM s JOIN f USING (auth_id)
