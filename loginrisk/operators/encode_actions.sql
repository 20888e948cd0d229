-- Each pending action encoded with its user's scalers (DuckDB dialect).
SELECT a.action_id, a.user_id, s.feature, s.category,
       (CASE s.feature
          WHEN 'phone_versions' THEN CASE WHEN a.phone_versions IS NOT DISTINCT FROM s.category THEN 1.0 ELSE 0.0 END
          WHEN 'location_or_ip' THEN CASE WHEN a.location_or_ip IS NOT DISTINCT FROM s.category THEN 1.0 ELSE 0.0 END
          WHEN 'hour_of_timestamp' THEN CAST(a.hour_of_timestamp AS DOUBLE)
          WHEN 'ios_sum' THEN CAST(a.ios_sum AS DOUBLE)
          WHEN 'android_sum' THEN CAST(a.android_sum AS DOUBLE)
          WHEN 'is_denied' THEN CAST(a.is_denied AS DOUBLE)
          WHEN 'session_duration' THEN CASE WHEN isnan(a.session_duration) THEN NULL ELSE a.session_duration END END
        - s.mean) / s.scale AS z
FROM pending_actions a JOIN scalers s ON s.user_id = a.user_id
