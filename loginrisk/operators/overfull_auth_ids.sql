-- Auth ids with a start, a finish and more than two lines in all (DuckDB dialect).
SELECT auth_id, starts, finishes, others FROM line_counts
WHERE starts > 0 AND finishes > 0 AND starts + finishes + others > 2
