-- Valid data-access rows with their UTC event date.
SELECT ts, user_id, resource, operation_type, bytes_transferred, is_sensitive,
       CAST(ts AS DATE) AS event_date
FROM data_access_logs
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND resource IS NOT NULL
  AND operation_type IS NOT NULL AND bytes_transferred IS NOT NULL AND is_sensitive IS NOT NULL
