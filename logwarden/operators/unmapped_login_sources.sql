-- Addresses of recent successes without any geolocation entry.
SELECT source_ip, count(*) AS logins, count(DISTINCT user_id) AS distinct_users,
       max(ts) AS last_login_ts
FROM auth_logs a
WHERE event_type = 'LOGIN_SUCCESS'
  AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
  AND source_ip IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ip_geolocation g WHERE g.ip = a.source_ip)
GROUP BY source_ip
