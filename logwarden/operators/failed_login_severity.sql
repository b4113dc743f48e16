-- Every pair with a failure in the window and its severity band.
SELECT user_id, source_ip, count(*) AS failed_count,
       CASE WHEN count(*) >= 20 THEN 'Critical'
            WHEN count(*) >= 10 THEN 'High'
            WHEN count(*) >= 5 THEN 'Medium'
            ELSE 'Informational' END AS severity
FROM auth_logs
WHERE event_type = 'LOGIN_FAILED'
  AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{window_hours} hours'
GROUP BY user_id, source_ip
