-- Twenty equal-width bins of non-null user consistency (DuckDB dialect).
WITH v AS (SELECT consistency AS x FROM user_consistency_rel WHERE consistency IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT least(CAST(floor((x - lo) * 20 / (hi - lo)) AS INTEGER) + 1, 20) AS bin, count(*) AS n FROM v, r GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM r, range(1, 21) t(i))
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lower, lo + g.bin * (hi - lo) / 20 AS upper, coalesce(b.n, 0) AS users
FROM g LEFT JOIN b USING (bin)
