-- Valid authentication rows with their UTC event date.
SELECT ts, user_id, source_ip, event_type, CAST(ts AS DATE) AS event_date
FROM auth_logs
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND source_ip IS NOT NULL
  AND event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS')
