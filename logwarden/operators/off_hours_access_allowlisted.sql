-- Off-hours access rows without users or resources allowlisted at as_of.
WITH active AS (
  SELECT kind, value FROM allowlist
  WHERE added_ts <= TIMESTAMPTZ '{as_of}'
    AND (expires_ts IS NULL OR expires_ts > TIMESTAMPTZ '{as_of}')
)
SELECT user_id, ts, resource, operation_type AS operation,
       hour(timezone('{timezone}', ts))::INTEGER AS local_hour,
       (hour(timezone('{timezone}', ts)) < {start_hour}
        OR hour(timezone('{timezone}', ts)) >= {end_hour}) AS is_off_hours
FROM data_access_logs d
WHERE is_sensitive AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
  AND NOT EXISTS (SELECT 1 FROM active a WHERE a.kind = 'user' AND a.value = d.user_id)
  AND NOT EXISTS (SELECT 1 FROM active a WHERE a.kind = 'resource' AND a.value = d.resource)
