-- Users with at least each detector's minimum number of sessions (DuckDB dialect).
SELECT s.detector, c.user_id, c.sessions
FROM settings s JOIN (SELECT user_id, count(*) AS sessions FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id) c
  ON c.sessions >= s.min_samples
