-- Distinct addresses per user and place over [as_of - lookback_days, as_of - 1 day).
SELECT a.user_id, g.country, g.region, g.city, count(DISTINCT a.source_ip) AS distinct_ips
FROM auth_logs a JOIN ip_geolocation g ON a.source_ip = g.ip
WHERE a.event_type = 'LOGIN_SUCCESS'
  AND a.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
  AND a.ts < TIMESTAMPTZ '{as_of}' - INTERVAL '1 day'
GROUP BY a.user_id, g.country, g.region, g.city
