-- Share of a user's actions on which all detectors agree (DuckDB dialect).
WITH r AS (SELECT * FROM current_verdicts WHERE detector IN (SELECT detector FROM settings)),
nd AS (SELECT count(*) AS n FROM settings),
a AS (SELECT user_id, auth_id, count(*) AS k, min(prediction) AS lo, max(prediction) AS hi FROM r GROUP BY ALL),
pu AS (SELECT user_id, count(*) AS actions, avg(CASE WHEN k = (SELECT n FROM nd) AND lo = hi THEN 1.0 ELSE 0.0 END) AS share FROM a GROUP BY user_id),
pd AS (SELECT user_id, detector, count(*) AS n FROM r GROUP BY ALL),
ok AS (SELECT user_id, count(*) = (SELECT n FROM nd) AND min(n) = max(n) AS ok FROM pd GROUP BY user_id)
SELECT user_id, actions, CASE WHEN ok THEN share END AS consistency FROM pu JOIN ok USING (user_id)
