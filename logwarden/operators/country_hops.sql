-- Consecutive logins of a user from different countries less than max_hours apart.
WITH country_of_ip AS (
  SELECT ip, min(country) AS country FROM ip_geolocation WHERE country IS NOT NULL GROUP BY ip
), logins AS (
  SELECT DISTINCT a.user_id, a.ts, a.source_ip, c.country
  FROM auth_logs a JOIN country_of_ip c ON a.source_ip = c.ip
  WHERE a.event_type = 'LOGIN_SUCCESS' AND a.user_id IS NOT NULL
    AND a.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
), ordered AS (
  SELECT *,
    lag(ts) OVER w AS prev_ts, lag(source_ip) OVER w AS prev_ip, lag(country) OVER w AS prev_country
  FROM logins
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, country, source_ip)
)
SELECT user_id, prev_ts, prev_ip, prev_country, ts, source_ip, country
FROM ordered
WHERE prev_ts IS NOT NULL AND prev_country <> country
  AND ts - prev_ts < INTERVAL '{max_hours} hours'
