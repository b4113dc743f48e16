-- Distinct resources per account today against its mean daily distinct resources.
WITH touched AS (
  SELECT DISTINCT user_id, resource, CAST(ts AS DATE) AS day
  FROM data_access_logs
  WHERE user_id IS NOT NULL AND resource IS NOT NULL
    AND ((ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{baseline_days} days'
          AND ts < TIMESTAMPTZ '{midnight}')
      OR (ts >= TIMESTAMPTZ '{midnight}' AND ts < TIMESTAMPTZ '{tomorrow_midnight}'))
), per_resource AS (
  SELECT user_id, resource,
         count(*) FILTER (WHERE day < DATE '{today}') AS base_days,
         bool_or(day = DATE '{today}') AS today
  FROM touched GROUP BY user_id, resource
), breadth AS (
  SELECT user_id, sum(base_days) AS t,
         count(*) FILTER (WHERE today) AS c,
         count(*) FILTER (WHERE today AND base_days = 0) AS unseen
  FROM per_resource GROUP BY user_id
), active AS (
  SELECT user_id, count(DISTINCT day) AS n FROM touched
  WHERE day < DATE '{today}' GROUP BY user_id
)
SELECT b.user_id, b.c AS today_resources, coalesce(a.n, 0) AS baseline_days,
  CASE WHEN a.n IS NOT NULL
       THEN ((2 * b.t * 100 + a.n) // (2 * a.n))::DECIMAL(38,0) * 0.01::DECIMAL(3,2)
  END AS baseline_avg_daily_resources,
  b.unseen AS unseen_resources,
  b.c >= {min_resources}
    AND (a.n IS NULL OR b.c * a.n * {mult_den} > b.t * {mult_num}) AS is_unusual
FROM breadth b LEFT JOIN active a ON a.user_id = b.user_id
WHERE b.c > 0
