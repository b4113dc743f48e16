-- Recent sensitive accesses marked as first access to the resource by the user.
WITH history AS (
  SELECT user_id, resource, count(*) AS n FROM data_access_logs
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND ts < TIMESTAMPTZ '{as_of}' - INTERVAL '1 day'
  GROUP BY 1, 2
)
SELECT r.user_id, r.ts, r.resource, r.operation_type, h.n IS NULL AS is_new_resource,
       coalesce(h.n, 0)::BIGINT AS history_count
FROM data_access_logs r
LEFT JOIN history h ON h.user_id = r.user_id AND h.resource = r.resource
WHERE r.is_sensitive AND r.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
