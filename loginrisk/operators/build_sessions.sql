-- One session per auth id with exactly one start and one finish line (DuckDB dialect).
SELECT * EXCLUDE (fm) FROM sessions_with_message
