-- Loaded and rejected rows per table under the load rules.
WITH counts AS (
  SELECT 'auth_logs' AS table_name, count(*) AS total,
         count(*) FILTER (WHERE ts IS NOT NULL AND user_id IS NOT NULL AND source_ip IS NOT NULL
                          AND event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS')) AS loaded
  FROM auth_logs
  UNION ALL
  SELECT 'data_access_logs', count(*),
         count(*) FILTER (WHERE ts IS NOT NULL AND user_id IS NOT NULL AND resource IS NOT NULL
                          AND operation_type IS NOT NULL AND bytes_transferred IS NOT NULL
                          AND is_sensitive IS NOT NULL)
  FROM data_access_logs
  UNION ALL
  SELECT 'user_permissions_audit', count(*),
         count(*) FILTER (WHERE ts IS NOT NULL AND admin_user IS NOT NULL
                          AND target_user IS NOT NULL AND action IS NOT NULL)
  FROM user_permissions_audit
  UNION ALL
  SELECT 'users', count(*),
         count(*) FILTER (WHERE user_id IS NOT NULL AND n = 1
                          AND (privilege_level IS NULL OR privilege_level >= 0))
  FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM users)
  UNION ALL
  SELECT 'ip_geolocation', count(*), count(*) FILTER (WHERE ip IS NOT NULL AND n = 1)
  FROM (SELECT *, count(*) OVER (PARTITION BY ip) AS n FROM ip_geolocation)
)
SELECT table_name, loaded AS loaded_rows, total - loaded AS rejected_rows FROM counts
