-- Active days, total and mean bytes per active day, per user.
WITH daily AS (
  SELECT user_id, CAST(ts AS DATE) AS day, sum(bytes_transferred::HUGEINT)::HUGEINT AS b
  FROM data_access_logs
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{baseline_days} days'
    AND ts < TIMESTAMPTZ '{midnight}'
  GROUP BY 1, 2
), per_user AS (
  SELECT user_id, count(*) AS n, sum(b)::HUGEINT AS t FROM daily GROUP BY 1
)
SELECT user_id, n AS active_days, t::DECIMAL(38,0) AS total_bytes,
       ((CASE WHEN t < 0 THEN -1 ELSE 1 END)
        * ((2 * abs(t) * 1000000 + n) // (2 * n)))::DECIMAL(38,0) * 0.000001::DECIMAL(7,6)
         AS avg_daily_bytes
FROM per_user
