-- Recent changes whose target is absent from users.
SELECT c.ts, c.admin_user, c.target_user, c.action, c.object, c.details
FROM user_permissions_audit c
WHERE c.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
  AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.target_user)
