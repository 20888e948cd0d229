-- Every non-query log line parsed (DuckDB dialect).
WITH l AS (
  SELECT *,
         CASE WHEN line_type = 'finish' THEN
           CASE WHEN contains(message, 'iOS') THEN 'iOS' WHEN contains(message, 'Android') THEN 'Android' END END AS pt
  FROM (SELECT p.line_id, p.ts, p.user_id, p.auth_id AS auth_key, p.line_type, p.message FROM parsed_lines p)
)
SELECT line_id, ts, user_id, auth_key, line_type,
       coalesce(contains(lower(message), 'denied'), false) AS is_denied,
       coalesce(contains(lower(message), 'approved'), false) AS is_approved,
       pt AS phone_type,
       CAST(CASE WHEN pt = 'iOS' THEN 1 ELSE 0 END AS INTEGER) AS ios_sum,
       CAST(CASE WHEN pt = 'Android' THEN 1 ELSE 0 END AS INTEGER) AS android_sum,
       CASE WHEN line_type = 'finish' THEN
         CASE WHEN contains(message, 'Android')
              THEN CASE WHEN regexp_matches(message, 'Android \d+; (.*?),') THEN regexp_extract(message, 'Android \d+; (.*?),', 1) END
              ELSE CASE WHEN regexp_matches(message, 'iOS \d+(?:\.\d+)*;\s([^,)]+)') THEN regexp_extract(message, 'iOS \d+(?:\.\d+)*;\s([^,)]+)', 1) END END
       END AS phone_versions,
       CASE WHEN line_type = 'finish' THEN
         coalesce(CASE WHEN regexp_matches(message, 'at (.*? \(\d{1,3}(?:\.\d{1,3}){3}\))')
                       THEN regexp_extract(message, 'at (.*? \(\d{1,3}(?:\.\d{1,3}){3}\))', 1) END,
                  'ip: ' || CASE WHEN regexp_matches(message, 'ip: (null|\d{1,3}(?:\.\d{1,3}){3})')
                                 THEN regexp_extract(message, 'ip: (null|\d{1,3}(?:\.\d{1,3}){3})', 1) END)
       END AS location_or_ip,
       CAST(hour(ts) AS INTEGER) AS hour_of_timestamp
FROM l
