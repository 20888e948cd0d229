-- Verdict counts of every configured detector for every user with verdicts (DuckDB dialect).
WITH u AS (SELECT DISTINCT user_id FROM current_verdicts),
c AS (SELECT detector, user_id, count(*) AS n FROM current_verdicts GROUP BY ALL)
SELECT s.detector, u.user_id, coalesce(c.n, 0) AS verdicts, coalesce(c.n, 0) > 0 AS has_verdicts
FROM settings s CROSS JOIN u LEFT JOIN c ON c.detector = s.detector AND c.user_id = u.user_id
