-- Stored verdicts re-derived from their scores and the thresholds, with agreement (DuckDB dialect).
SELECT *, verdict = stored_prediction AS agrees FROM (
SELECT c.detector, c.auth_id, c.score,
       CASE WHEN t.threshold_invalid IS NULL THEN NULL
            WHEN c.score IS NULL OR isnan(c.score) THEN 'error'
            WHEN c.score <= t.threshold_invalid THEN 'invalid'
            WHEN c.score <= t.threshold_second_check THEN 'need_second_check' ELSE 'valid' END AS verdict,
       c.prediction AS stored_prediction
FROM current_verdicts c LEFT JOIN settings t USING (detector)
)
