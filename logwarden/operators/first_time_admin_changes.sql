-- Recent changes by admins with no change in the history period before them.
WITH recent AS (
  SELECT ts, admin_user, target_user, action, object FROM user_permissions_audit
  WHERE admin_user IS NOT NULL AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
), known AS (
  SELECT DISTINCT admin_user FROM user_permissions_audit
  WHERE admin_user IS NOT NULL
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{history_days} days'
    AND ts < TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
), fresh AS (
  SELECT * FROM recent r WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.admin_user = r.admin_user)
), per_admin AS (
  SELECT admin_user, count(*) AS admin_recent_changes FROM fresh GROUP BY admin_user
)
SELECT f.ts, f.admin_user, f.target_user, f.action, f.object,
       EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.admin_user) AS admin_in_directory,
       p.admin_recent_changes
FROM fresh f JOIN per_admin p ON p.admin_user = f.admin_user
