-- Escalations with the target's sensitive accesses in the following hours.
WITH esc AS (
  SELECT * FROM user_permissions_audit
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND (coalesce(action ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(object ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(details ILIKE '{pattern}' ESCAPE '\', false))
), rows AS (
  SELECT e.target_user, e.admin_user, e.ts, e.action, e.object,
         row_number() OVER () AS rid
  FROM esc e LEFT JOIN users u ON e.target_user = u.user_id
)
SELECT r.target_user, r.admin_user, r.ts, r.action, r.object, count(*) AS access_count,
       min(d.ts) AS first_access_ts, sum(d.bytes_transferred::HUGEINT)::DECIMAL(38,0) AS total_bytes
FROM rows r JOIN data_access_logs d
  ON d.user_id = r.target_user AND d.is_sensitive
 AND d.ts >= r.ts AND d.ts < r.ts + INTERVAL '{follow_hours} hours'
GROUP BY r.rid, r.target_user, r.admin_user, r.ts, r.action, r.object
