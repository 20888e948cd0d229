-- Count and share of each verdict per detector (DuckDB dialect).
WITH v(verdict) AS (VALUES ('valid'), ('need_second_check'), ('invalid')),
d AS (SELECT DISTINCT detector FROM current_verdicts),
c AS (SELECT detector, prediction AS verdict, count(*) AS n FROM current_verdicts GROUP BY ALL),
g AS (SELECT d.detector, v.verdict, coalesce(c.n, 0) AS actions FROM d CROSS JOIN v LEFT JOIN c USING (detector, verdict))
SELECT detector, verdict, actions,
       CASE WHEN sum(actions) OVER (PARTITION BY detector) = 0 THEN 0.0
            ELSE 100.0 * actions / sum(actions) OVER (PARTITION BY detector) END AS pct
FROM g
