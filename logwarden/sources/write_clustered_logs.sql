-- Rows and time span per log and event date of the loaded (valid) rows.
SELECT 'auth_logs' AS table_name, CAST(ts AS DATE) AS event_date, count(*) AS row_count,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM auth_logs
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND source_ip IS NOT NULL
  AND event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS')
GROUP BY 2
UNION ALL
SELECT 'data_access_logs', CAST(ts AS DATE), count(*), min(ts), max(ts)
FROM data_access_logs
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND resource IS NOT NULL
  AND operation_type IS NOT NULL AND bytes_transferred IS NOT NULL AND is_sensitive IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'user_permissions_audit', CAST(ts AS DATE), count(*), min(ts), max(ts)
FROM user_permissions_audit
WHERE ts IS NOT NULL AND admin_user IS NOT NULL AND target_user IS NOT NULL AND action IS NOT NULL
GROUP BY 2
