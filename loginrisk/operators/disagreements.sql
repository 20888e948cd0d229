-- Non-unanimous actions of fully covered users, with their position (DuckDB dialect).
WITH r AS (SELECT * FROM current_verdicts WHERE detector IN (SELECT detector FROM settings)),
nd AS (SELECT count(*) AS n FROM settings),
pd AS (SELECT user_id, detector, count(*) AS n FROM r GROUP BY ALL),
ok AS (SELECT user_id FROM pd GROUP BY user_id HAVING count(*) = (SELECT n FROM nd) AND min(n) = max(n)),
a AS (SELECT user_id, auth_id, count(*) AS k, min(prediction) AS lo, max(prediction) AS hi, min(ts) AS ts,
             map_from_entries(list((detector, prediction))) AS predictions
      FROM r WHERE user_id IN (SELECT user_id FROM ok) GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, auth_id) - 1 AS INTEGER) AS position FROM a)
SELECT user_id, auth_id, position, predictions FROM p WHERE NOT (k = (SELECT n FROM nd) AND lo = hi)
