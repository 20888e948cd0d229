-- Sessions built from the streamed log equal the batch sessions (DuckDB dialect).
SELECT * EXCLUDE (fm) FROM sessions_with_message
