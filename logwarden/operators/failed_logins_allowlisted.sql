-- Failed-login findings without pairs whose user or address is allowlisted at as_of.
WITH active AS (
  SELECT kind, value FROM allowlist
  WHERE added_ts <= TIMESTAMPTZ '{as_of}'
    AND (expires_ts IS NULL OR expires_ts > TIMESTAMPTZ '{as_of}')
), found AS (
  SELECT user_id, source_ip, count(*) AS failed_count, min(ts) AS first_failed_ts,
         max(ts) AS last_failed_ts,
         CASE WHEN count(*) >= 20 THEN 'Critical' WHEN count(*) >= 10 THEN 'High'
              WHEN count(*) >= 5 THEN 'Medium' ELSE 'Informational' END AS recommended_severity
  FROM auth_logs
  WHERE event_type = 'LOGIN_FAILED'
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
  GROUP BY user_id, source_ip HAVING count(*) >= {threshold}
)
SELECT * FROM found f
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.kind = 'user' AND a.value = f.user_id)
  AND NOT EXISTS (SELECT 1 FROM active a WHERE a.kind = 'ip' AND a.value = f.source_ip)
