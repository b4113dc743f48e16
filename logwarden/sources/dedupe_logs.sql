-- Input, distinct and repeated rows per log and UTC day (NULL equal to NULL).
WITH g AS (
  SELECT 'auth_logs' AS table_name, CAST(ts AS DATE) AS day, count(*) AS k
  FROM auth_logs GROUP BY ts, user_id, source_ip, event_type
  UNION ALL
  SELECT 'data_access_logs', CAST(ts AS DATE), count(*)
  FROM data_access_logs
  GROUP BY ts, user_id, resource, operation_type, bytes_transferred, is_sensitive
  UNION ALL
  SELECT 'user_permissions_audit', CAST(ts AS DATE), count(*)
  FROM user_permissions_audit GROUP BY ts, admin_user, target_user, action, object, details
)
SELECT table_name, day, sum(k)::BIGINT AS input_rows, count(*) AS distinct_rows,
       (sum(k) - count(*))::BIGINT AS repeat_rows
FROM g GROUP BY table_name, day
