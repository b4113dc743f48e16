-- Sensitive accesses of the last 7 days with local date and hour.
SELECT user_id, ts, resource, operation_type, bytes_transferred,
       CAST(timezone('{timezone}', ts) AS DATE) AS local_date,
       hour(timezone('{timezone}', ts))::INTEGER AS local_hour
FROM data_access_logs
WHERE is_sensitive AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
