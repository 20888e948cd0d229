-- Configured weight of each feature per detector (DuckDB dialect).
SELECT feature, max(weight) FILTER (WHERE detector = 'iforest') AS iforest,
       max(weight) FILTER (WHERE detector = 'lof') AS lof, max(weight) FILTER (WHERE detector = 'ocsvm') AS ocsvm
FROM detector_settings GROUP BY feature
