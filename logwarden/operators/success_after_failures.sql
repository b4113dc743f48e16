-- Flagged pairs with a later success from the same address.
WITH flagged AS (
  SELECT user_id, source_ip, count(*) AS failed_count, min(ts) AS first_failed_ts
  FROM auth_logs
  WHERE event_type = 'LOGIN_FAILED'
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
  GROUP BY user_id, source_ip
  HAVING count(*) >= {threshold}
)
SELECT f.user_id, f.source_ip, f.failed_count, f.first_failed_ts,
       min(a.ts) AS first_success_ts, count(*) AS successes_after
FROM flagged f JOIN auth_logs a
  ON a.user_id = f.user_id AND a.source_ip = f.source_ip
 AND a.event_type = 'LOGIN_SUCCESS' AND a.ts > f.first_failed_ts
GROUP BY f.user_id, f.source_ip, f.failed_count, f.first_failed_ts
