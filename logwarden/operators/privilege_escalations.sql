-- Escalations only, with the target's level and LOW / HIGH sentence.
WITH esc AS (
  SELECT * FROM user_permissions_audit
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND (coalesce(action ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(object ILIKE '{pattern}' ESCAPE '\', false)
      OR coalesce(details ILIKE '{pattern}' ESCAPE '\', false))
)
SELECT e.target_user, e.action, e.object, e.admin_user, e.ts, u.privilege_level,
       CASE WHEN coalesce(u.privilege_level, 0) < 5 THEN '{low_steps}' ELSE '{high_steps}' END
         AS recommended_investigation_steps
FROM esc e LEFT JOIN users u ON e.target_user = u.user_id
