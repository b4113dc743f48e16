-- Audit rows inside the lookback, unchanged.
SELECT ts, admin_user, target_user, action, object, details
FROM user_permissions_audit
WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
