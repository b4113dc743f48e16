-- Today's bytes against the mean daily bytes of a baseline, per group.
-- Rounding is exact integer arithmetic: half away from zero.
WITH scoped AS (
  SELECT {keys}, CAST(ts AS DATE) AS day, bytes_transferred::HUGEINT AS b
  FROM data_access_logs
  WHERE ({row_filter})
    AND ((ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{baseline_days} days'
          AND ts < TIMESTAMPTZ '{midnight}')
      OR (ts >= TIMESTAMPTZ '{midnight}'
          AND ts < TIMESTAMPTZ '{midnight}' + INTERVAL '1 day'))
), daily AS (
  SELECT {keys}, day, sum(b)::HUGEINT AS b FROM scoped GROUP BY ALL
), parts AS (
  SELECT {keys},
         sum(b) FILTER (WHERE day < DATE '{today}')::HUGEINT AS t,
         count(*) FILTER (WHERE day < DATE '{today}') AS n,
         sum(b) FILTER (WHERE day = DATE '{today}')::HUGEINT AS c
  FROM daily GROUP BY ALL
)
SELECT {keys},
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
