-- Profile weight of every model feature of every eligible session; no feature is a profile column (DuckDB dialect).
SELECT auth_id, user_id, feature, 1.0 AS weight FROM session_features_rel
