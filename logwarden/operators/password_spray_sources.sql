-- Addresses whose failures in the window hit at least min_users accounts.
SELECT source_ip, count(DISTINCT user_id) AS distinct_users, count(*) AS failed_count,
       min(ts) AS first_failed_ts, max(ts) AS last_failed_ts
FROM auth_logs
WHERE event_type = 'LOGIN_FAILED'
  AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
GROUP BY source_ip
HAVING count(DISTINCT user_id) >= {min_users}
