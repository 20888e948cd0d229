-- Three seeded-random users per detector and non-valid verdict (DuckDB dialect).
SELECT detector, verdict, user_id, actions FROM (
  SELECT *, row_number() OVER (PARTITION BY detector, verdict ORDER BY md5('42:' || user_id), user_id) AS r
  FROM (SELECT detector, prediction AS verdict, user_id, count(*) AS actions FROM current_verdicts
        WHERE prediction IN ('need_second_check', 'invalid') GROUP BY ALL))
WHERE r <= 3
