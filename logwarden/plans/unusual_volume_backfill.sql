-- The unusual-volume detection with as_of at midnight of each day of the range.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT user_id, CAST(ts AS DATE) AS day, sum(bytes_transferred::HUGEINT)::HUGEINT AS b
  FROM data_access_logs WHERE ts IS NOT NULL GROUP BY 1, 2
), parts AS (
  SELECT d.run_date, x.user_id,
         sum(x.b) FILTER (WHERE x.day < d.run_date)::HUGEINT AS t,
         count(*) FILTER (WHERE x.day < d.run_date) AS n,
         sum(x.b) FILTER (WHERE x.day = d.run_date)::HUGEINT AS c
  FROM days d JOIN daily x ON x.day >= d.run_date - {baseline_days} AND x.day <= d.run_date
  GROUP BY 1, 2
)
SELECT run_date, user_id,
  CASE WHEN t IS NULL THEN 0::DECIMAL(38,6)
       ELSE ((CASE WHEN t < 0 THEN -1 ELSE 1 END)
             * ((2 * abs(t) * 1000000 + n) // (2 * n)))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6)
  END AS baseline_avg_daily_bytes,
  coalesce(c, 0)::DECIMAL(38,0) AS current_day_bytes,
  CASE WHEN c IS NOT NULL AND t IS NOT NULL AND t <> 0 THEN
       ((CASE WHEN (c < 0) <> (t < 0) AND c <> 0 THEN -1 ELSE 1 END)
        * ((200 * abs(c) * n + abs(t)) // (2 * abs(t))))::DECIMAL(38,0) * 0.01::DECIMAL(3,2)
  END AS ratio,
  CASE WHEN c IS NULL THEN NULL
       WHEN t IS NOT NULL AND t <> 0 THEN c * n * {mult_den} > t * {mult_num}
       ELSE c > 0 END AS alert_flag
FROM parts
