-- Failures per user and address since as_of - window_hours, no threshold.
SELECT user_id, source_ip, count(*) AS failed_count,
       min(ts) AS first_failed_ts, max(ts) AS last_failed_ts
FROM auth_logs
WHERE event_type = 'LOGIN_FAILED'
  AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
GROUP BY user_id, source_ip
