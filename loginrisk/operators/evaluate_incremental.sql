-- Sessions of modelled users without a stored verdict for a detector (DuckDB dialect).
SELECT l.detector, s.auth_id, s.user_id, s.ts
FROM sessions s JOIN load_models_rel l ON l.user_id = s.user_id AND l.has_model
WHERE NOT EXISTS (SELECT 1 FROM past_verdicts p WHERE p.detector = l.detector AND p.auth_id = s.auth_id)
