-- Every action with the sampled verdict of each sampled user, with profile figures (DuckDB dialect).
SELECT c.detector, c.prediction AS verdict, c.user_id, c.auth_id, c.ts, c.score,
       p.average_login_hour, p.denial_rate, p.device_changes
FROM current_verdicts c
JOIN flag_sample f ON f.detector = c.detector AND f.verdict = c.prediction AND f.user_id = c.user_id
LEFT JOIN profiles_rel p ON p.user_id = c.user_id
