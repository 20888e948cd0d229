-- A seeded fifth of each eligible user's sessions marked as holdout (DuckDB dialect).
SELECT auth_id, user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY md5('42:' || auth_id), auth_id) <= ceil(count(*) OVER (PARTITION BY user_id) / 5) AS in_holdout
FROM eligible
