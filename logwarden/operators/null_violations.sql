-- NULL counts per required column of the five tables.
SELECT 'auth_logs' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT count(*) FILTER (WHERE ts IS NULL) AS ts, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE source_ip IS NULL) AS source_ip,
         count(*) FILTER (WHERE event_type IS NULL) AS event_type
  FROM auth_logs) UNPIVOT (n FOR c IN (ts, user_id, source_ip, event_type))
UNION ALL
SELECT 'data_access_logs', c, n FROM (
  SELECT count(*) FILTER (WHERE ts IS NULL) AS ts, count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE resource IS NULL) AS resource,
         count(*) FILTER (WHERE operation_type IS NULL) AS operation_type,
         count(*) FILTER (WHERE bytes_transferred IS NULL) AS bytes_transferred,
         count(*) FILTER (WHERE is_sensitive IS NULL) AS is_sensitive
  FROM data_access_logs)
  UNPIVOT (n FOR c IN (ts, user_id, resource, operation_type, bytes_transferred, is_sensitive))
UNION ALL
SELECT 'user_permissions_audit', c, n FROM (
  SELECT count(*) FILTER (WHERE ts IS NULL) AS ts, count(*) FILTER (WHERE admin_user IS NULL) AS admin_user,
         count(*) FILTER (WHERE target_user IS NULL) AS target_user,
         count(*) FILTER (WHERE action IS NULL) AS action
  FROM user_permissions_audit) UNPIVOT (n FOR c IN (ts, admin_user, target_user, action))
UNION ALL
SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL
SELECT 'ip_geolocation', 'ip', count(*) FILTER (WHERE ip IS NULL) FROM ip_geolocation
