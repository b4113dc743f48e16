-- Recent changes with the target's level and the keyword flag.
SELECT c.ts, c.admin_user, c.target_user, c.action, c.object, c.details,
       u.privilege_level AS target_privilege_level,
       coalesce(c.action ILIKE '{pattern}' ESCAPE '\', false)
         OR coalesce(c.object ILIKE '{pattern}' ESCAPE '\', false)
         OR coalesce(c.details ILIKE '{pattern}' ESCAPE '\', false) AS has_keyword
FROM user_permissions_audit c LEFT JOIN users u ON c.target_user = u.user_id
WHERE c.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
