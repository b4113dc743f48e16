-- Accounts with a success in the last day and none in the quiet period before.
WITH ok AS (
  SELECT user_id, ts, source_ip FROM auth_logs
  WHERE event_type = 'LOGIN_SUCCESS' AND user_id IS NOT NULL AND ts IS NOT NULL
), recent AS (
  SELECT user_id, min(ts) AS first_recent_ts FROM ok
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '1 day' GROUP BY user_id
)
SELECT r.user_id, r.first_recent_ts,
       (SELECT min(o.source_ip) FROM ok o WHERE o.user_id = r.user_id AND o.ts = r.first_recent_ts)
         AS source_ip,
       (SELECT max(o.ts) FROM ok o WHERE o.user_id = r.user_id
          AND o.ts < TIMESTAMPTZ '{as_of}' - INTERVAL '1 day' - INTERVAL '{quiet_days} days')
         AS last_success_before
FROM recent r
WHERE NOT EXISTS (
  SELECT 1 FROM ok o WHERE o.user_id = r.user_id
    AND o.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '1 day' - INTERVAL '{quiet_days} days'
    AND o.ts < TIMESTAMPTZ '{as_of}' - INTERVAL '1 day')
