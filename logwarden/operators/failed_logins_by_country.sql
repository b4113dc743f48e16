-- Failures and distinct accounts and addresses per source country.
SELECT g.country, count(*) AS failed_count, count(DISTINCT a.user_id) AS distinct_users,
       count(DISTINCT a.source_ip) AS distinct_ips
FROM auth_logs a LEFT JOIN ip_geolocation g ON a.source_ip = g.ip
WHERE a.event_type = 'LOGIN_FAILED'
  AND a.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
GROUP BY g.country
