-- Mean user F1 per tertile of duration and of action count (DuckDB dialect).
WITH l AS (
  SELECT detector, weighted_f1, 'session_duration' AS characteristic, mean_duration AS v FROM user_f1
  UNION ALL SELECT detector, weighted_f1, 'action_count', CAST(actions AS DOUBLE) FROM user_f1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY detector, characteristic ORDER BY v) - 1 AS i,
         count(*) OVER (PARTITION BY detector, characteristic) AS n FROM l
), e AS (
  SELECT detector, characteristic, max(v) FILTER (WHERE i = floor((n - 1) / 3)) AS e1,
         max(v) FILTER (WHERE i = floor(2 * (n - 1) / 3)) AS e2 FROM r GROUP BY ALL
)
SELECT detector, characteristic,
       round_even(avg(weighted_f1) FILTER (WHERE v <= e1), 3) AS low,
       round_even(avg(weighted_f1) FILTER (WHERE v > e1 AND v <= e2), 3) AS medium,
       round_even(avg(weighted_f1) FILTER (WHERE v > e2), 3) AS high
FROM l JOIN e USING (detector, characteristic) GROUP BY ALL
