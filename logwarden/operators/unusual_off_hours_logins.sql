-- Off-hours successes of the last 7 days with the account's off-hours history.
WITH ok AS (
  SELECT user_id, ts, source_ip, hour(timezone('{timezone}', ts))::INTEGER AS local_hour
  FROM auth_logs
  WHERE event_type = 'LOGIN_SUCCESS' AND user_id IS NOT NULL AND ts IS NOT NULL
), tagged AS (
  SELECT *, (local_hour < {start_hour} OR local_hour >= {end_hour}) AS off FROM ok
), history AS (
  SELECT user_id, count(*) AS history_logins,
         count(*) FILTER (WHERE off) AS history_off_hours_logins
  FROM tagged
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND ts < TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
  GROUP BY user_id
)
SELECT r.user_id, r.ts, r.source_ip, r.local_hour,
       coalesce(h.history_logins, 0) AS history_logins,
       coalesce(h.history_off_hours_logins, 0) AS history_off_hours_logins,
       coalesce(h.history_logins, 0) = 0
         OR coalesce(h.history_off_hours_logins, 0) * 100
            < {max_share_pct} * coalesce(h.history_logins, 0) AS is_unusual
FROM tagged r LEFT JOIN history h ON h.user_id = r.user_id
WHERE r.off AND r.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
