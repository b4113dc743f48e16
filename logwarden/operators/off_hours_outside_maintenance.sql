-- Off-hours sensitive accesses of the last 7 days that no window of the user covers.
SELECT d.user_id, d.ts, d.resource, d.operation_type AS operation,
       hour(timezone('{timezone}', d.ts))::INTEGER AS local_hour, true AS is_off_hours
FROM data_access_logs d
WHERE d.is_sensitive AND d.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
  AND (hour(timezone('{timezone}', d.ts)) < {start_hour}
       OR hour(timezone('{timezone}', d.ts)) >= {end_hour})
  AND NOT EXISTS (
    SELECT 1 FROM maintenance_windows w
    WHERE w.user_id = d.user_id AND w.start_ts <= d.ts AND (w.end_ts IS NULL OR d.ts < w.end_ts))
