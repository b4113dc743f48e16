-- Each user-day total in population standard deviations from the user's mean.
WITH daily AS (
  SELECT user_id, CAST(ts AS DATE) AS day, sum(bytes_transferred::HUGEINT)::DECIMAL(38,0) AS total_bytes
  FROM data_access_logs WHERE ts IS NOT NULL GROUP BY 1, 2
), stats AS (
  SELECT user_id, avg(total_bytes::DOUBLE) AS mean_bytes,
         stddev_pop(total_bytes::DOUBLE) AS stddev_bytes, count(*) AS days
  FROM daily GROUP BY 1
)
SELECT d.user_id, d.day, d.total_bytes, s.mean_bytes, s.stddev_bytes,
       CASE WHEN s.days > 1 AND s.stddev_bytes <> 0
            THEN (d.total_bytes::DOUBLE - s.mean_bytes) / s.stddev_bytes END AS zscore
FROM daily d JOIN stats s ON d.user_id IS NOT DISTINCT FROM s.user_id
