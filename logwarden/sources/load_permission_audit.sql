-- Valid permission audit rows with their UTC event date.
SELECT ts, admin_user, target_user, action, object, details, CAST(ts AS DATE) AS event_date
FROM user_permissions_audit
WHERE ts IS NOT NULL AND admin_user IS NOT NULL AND target_user IS NOT NULL AND action IS NOT NULL
