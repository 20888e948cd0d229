-- Eligible users without a usable stored model (DuckDB dialect).
WITH e AS (
  SELECT s.detector, c.user_id, c.sessions
  FROM settings s JOIN (SELECT user_id, count(*) AS sessions FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id) c
    ON c.sessions >= s.min_samples)
SELECT e.detector, e.user_id, e.sessions, CASE WHEN l.stored_rows = 0 THEN 'missing' ELSE 'stale_config' END AS reason
FROM e JOIN load_models_rel l USING (detector, user_id) WHERE NOT l.has_model
