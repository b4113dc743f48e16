-- Per entry and log: matching activity before as_of outside the entry's active period.
WITH matches AS (
  SELECT e.entry_id, 'auth_logs' AS log_name, a.ts, e.added_ts, e.expires_ts
  FROM allowlist e JOIN auth_logs a
    ON (e.kind = 'user' AND a.user_id = e.value) OR (e.kind = 'ip' AND a.source_ip = e.value)
  UNION ALL
  SELECT e.entry_id, 'data_access_logs', d.ts, e.added_ts, e.expires_ts
  FROM allowlist e JOIN data_access_logs d
    ON (e.kind = 'user' AND d.user_id = e.value) OR (e.kind = 'resource' AND d.resource = e.value)
)
SELECT entry_id, log_name, count(*) AS rows_outside, max(ts) AS last_ts
FROM matches
WHERE ts < TIMESTAMPTZ '{as_of}'
  AND (ts < added_ts OR (expires_ts IS NOT NULL AND ts >= expires_ts))
GROUP BY entry_id, log_name
