-- Exact bytes per user within the UTC day of as_of.
SELECT user_id, sum(bytes_transferred::HUGEINT)::DECIMAL(38,0) AS current_day_bytes
FROM data_access_logs
WHERE ts >= TIMESTAMPTZ '{midnight}' AND ts < TIMESTAMPTZ '{midnight}' + INTERVAL '1 day'
GROUP BY 1
