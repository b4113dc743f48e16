-- Recent successful logins marked new region against history.
WITH logins AS (
  SELECT a.user_id, a.ts, a.source_ip, g.country, g.region, g.city
  FROM auth_logs a JOIN ip_geolocation g ON a.source_ip = g.ip
  WHERE a.event_type = 'LOGIN_SUCCESS'
), history AS (
  SELECT user_id, country, region, count(DISTINCT source_ip) AS n
  FROM logins
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND ts < TIMESTAMPTZ '{as_of}' - INTERVAL '1 day'
  GROUP BY 1, 2, 3
)
SELECT l.user_id, l.ts AS login_ts, l.source_ip, l.country, l.region,
       h.n IS NULL AS is_new_region, coalesce(h.n, 0)::BIGINT AS historical_count
FROM logins l
LEFT JOIN history h ON h.user_id = l.user_id AND h.country = l.country AND h.region = l.region
WHERE l.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
