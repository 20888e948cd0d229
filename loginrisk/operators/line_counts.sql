-- Line counts by type per auth id over usable lines (DuckDB dialect).
SELECT auth_id, count(*) FILTER (WHERE line_type = 'start') AS starts,
       count(*) FILTER (WHERE line_type = 'finish') AS finishes,
       count(*) FILTER (WHERE line_type = 'other') AS others
FROM parsed_lines WHERE message IS NOT NULL AND ts IS NOT NULL AND auth_id IS NOT NULL GROUP BY auth_id
