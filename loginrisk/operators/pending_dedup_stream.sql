-- Pending actions with redeliveries dropped (DuckDB dialect).
SELECT * FROM pending_actions
