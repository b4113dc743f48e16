-- Successful logins paired with every geolocation entry of their address.
SELECT a.user_id, a.ts, a.source_ip, g.country, g.region, g.city
FROM auth_logs a JOIN ip_geolocation g ON a.source_ip = g.ip
WHERE a.event_type = 'LOGIN_SUCCESS'
