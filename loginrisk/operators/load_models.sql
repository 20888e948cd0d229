-- Whether each detector has a usable stored model for each user (DuckDB dialect).
WITH u AS (SELECT DISTINCT user_id FROM sessions WHERE user_id IS NOT NULL),
m AS (SELECT m.detector, m.user_id, count(*) AS stored_rows,
             coalesce(bool_or(m.config_fingerprint = s.config_fingerprint), false) AS has_model,
             max(m.fitted_at) FILTER (WHERE m.config_fingerprint = s.config_fingerprint) AS last_fitted
      FROM model_store m JOIN settings s USING (detector) GROUP BY ALL)
SELECT s.detector, u.user_id, coalesce(m.has_model, false) AS has_model, coalesce(m.stored_rows, 0) AS stored_rows, m.last_fitted
FROM settings s CROSS JOIN u LEFT JOIN m ON m.detector = s.detector AND m.user_id = u.user_id
