-- Each failure with the failures of its pair in (ts - window, ts].
SELECT user_id, source_ip, ts,
       count(*) OVER (PARTITION BY user_id, source_ip ORDER BY ts
                      RANGE BETWEEN INTERVAL '{window_hours} hours' - INTERVAL '1 microsecond'
                      PRECEDING AND CURRENT ROW) AS rolling_count
FROM auth_logs
WHERE event_type = 'LOGIN_FAILED' AND ts IS NOT NULL
