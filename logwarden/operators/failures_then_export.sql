-- Flagged failure pairs with the user's exports within follow_hours of the last failure.
WITH flags AS (
  SELECT user_id, source_ip, count(*) AS failed_count, max(ts) AS last_failed_ts
  FROM auth_logs
  WHERE event_type = 'LOGIN_FAILED'
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
  GROUP BY user_id, source_ip HAVING count(*) >= {threshold}
)
SELECT f.user_id, f.source_ip, f.failed_count, f.last_failed_ts, d.ts AS export_ts,
       d.resource, d.bytes_transferred
FROM flags f JOIN data_access_logs d
  ON d.user_id = f.user_id AND d.operation_type = 'EXPORT'
 AND d.ts >= f.last_failed_ts AND d.ts <= f.last_failed_ts + INTERVAL '{follow_hours} hours'
