-- Exact bytes per user and UTC day over [as_of - baseline_days, midnight).
SELECT user_id, CAST(ts AS DATE) AS day, sum(bytes_transferred::HUGEINT)::DECIMAL(38,0) AS total_bytes
FROM data_access_logs
WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{baseline_days} days'
  AND ts < TIMESTAMPTZ '{midnight}'
GROUP BY 1, 2
