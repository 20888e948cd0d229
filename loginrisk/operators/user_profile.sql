-- The profile of the busiest shared account (DuckDB dialect).
SELECT * FROM profiles_rel WHERE user_id = 'svc-relay-01'
