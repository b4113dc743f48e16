-- Per pair, the hourly runs in the range that flagged it (rows up to each run's instant).
WITH hours AS (
  SELECT h FROM generate_series(TIMESTAMPTZ '{first_as_of}', TIMESTAMPTZ '{last_as_of}',
                                INTERVAL 1 HOUR) t(h)
), runs AS (
  SELECT h.h AS run_as_of, a.user_id, a.source_ip, count(*) AS n
  FROM hours h JOIN auth_logs a
    ON a.event_type = 'LOGIN_FAILED' AND a.ts <= h.h
   AND a.ts >= h.h - INTERVAL '{window_hours} hours'
  GROUP BY 1, 2, 3 HAVING count(*) >= {threshold}
)
SELECT user_id, source_ip, min(run_as_of) AS first_flagged_as_of,
       max(run_as_of) AS last_flagged_as_of, max(n) AS peak_failed_count,
       arg_max(CASE WHEN n >= 20 THEN 'Critical' WHEN n >= 10 THEN 'High'
                    WHEN n >= 5 THEN 'Medium' ELSE 'Informational' END, run_as_of)
         AS last_severity,
       count(*) AS runs_flagged
FROM runs GROUP BY user_id, source_ip
