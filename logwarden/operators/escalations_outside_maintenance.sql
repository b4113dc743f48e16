-- LOW and HIGH escalations whose admin had no covering maintenance window.
WITH esc AS (
  SELECT * FROM user_permissions_audit
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND (coalesce(action ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(object ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(details ILIKE '{pattern}' ESCAPE '\', false))
), classed AS (
  SELECT e.target_user, e.action, e.object, e.admin_user, e.ts,
         CASE WHEN coalesce(u.privilege_level, 0) < 5 THEN 'LOW' ELSE 'HIGH' END AS class
  FROM esc e LEFT JOIN users u ON e.target_user = u.user_id
)
SELECT * FROM classed c
WHERE NOT EXISTS (
  SELECT 1 FROM maintenance_windows w
  WHERE w.user_id = c.admin_user AND w.start_ts <= c.ts AND (w.end_ts IS NULL OR c.ts < w.end_ts))
