-- The failed-login detection as run at the end of each UTC day of the range.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) t(d)
)
SELECT d.run_date, a.user_id, a.source_ip, count(*) AS failed_count,
       min(a.ts) AS first_failed_ts, max(a.ts) AS last_failed_ts,
       CASE WHEN count(*) >= 20 THEN 'Critical' WHEN count(*) >= 10 THEN 'High'
            WHEN count(*) >= 5 THEN 'Medium' ELSE 'Informational' END AS recommended_severity
FROM days d JOIN auth_logs a
  ON a.event_type = 'LOGIN_FAILED'
 AND a.ts >= CAST(d.run_date + INTERVAL 1 DAY AS TIMESTAMPTZ) - INTERVAL '{window_hours} hours'
 AND a.ts < CAST(d.run_date + INTERVAL 1 DAY AS TIMESTAMPTZ)
GROUP BY d.run_date, a.user_id, a.source_ip
HAVING count(*) >= {threshold}
