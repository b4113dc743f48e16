-- Bursts of failures per user and address split by quiet gaps of gap_minutes or more.
WITH f AS (
  SELECT user_id, source_ip, ts FROM auth_logs
  WHERE event_type = 'LOGIN_FAILED' AND ts IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR ts - lag(ts) OVER w >= INTERVAL '{gap_minutes} minutes' THEN 1 ELSE 0 END AS brk
  FROM f WINDOW w AS (PARTITION BY user_id, source_ip ORDER BY ts)
), h AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id, source_ip ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM g
)
SELECT user_id, source_ip, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS failed_count
FROM h GROUP BY user_id, source_ip, grp HAVING count(*) >= {min_failures}
