-- The k accounts with the most failures in the window.
SELECT row_number() OVER (ORDER BY failed_count DESC, user_id)::INTEGER AS rank,
       user_id, failed_count, distinct_ips
FROM (
  SELECT user_id, count(*) AS failed_count, count(DISTINCT source_ip) AS distinct_ips
  FROM auth_logs
  WHERE event_type = 'LOGIN_FAILED' AND user_id IS NOT NULL
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
  GROUP BY user_id
)
QUALIFY rank <= {k}
