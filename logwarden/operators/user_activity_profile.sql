-- One row per account seen in any log over [as_of - days, as_of).
WITH a AS (
  SELECT * FROM auth_logs
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{days} days' AND ts < TIMESTAMPTZ '{as_of}'
), d AS (
  SELECT * FROM data_access_logs
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{days} days' AND ts < TIMESTAMPTZ '{as_of}'
), p AS (
  SELECT * FROM user_permissions_audit
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{days} days' AND ts < TIMESTAMPTZ '{as_of}'
), ids AS (
  SELECT user_id FROM a UNION SELECT user_id FROM d
  UNION SELECT admin_user FROM p UNION SELECT target_user FROM p
), uniq AS (
  SELECT user_id, any_value(department) AS department, any_value(privilege_level) AS privilege_level
  FROM users GROUP BY user_id HAVING count(*) = 1
)
SELECT i.user_id, u.department, u.privilege_level,
  (SELECT count(*) FROM a WHERE a.user_id = i.user_id AND a.event_type = 'LOGIN_SUCCESS') AS logins_ok,
  (SELECT count(*) FROM a WHERE a.user_id = i.user_id AND a.event_type = 'LOGIN_FAILED') AS logins_failed,
  (SELECT count(DISTINCT source_ip) FROM a WHERE a.user_id = i.user_id) AS distinct_ips,
  (SELECT count(*) FROM d WHERE d.user_id = i.user_id) AS accesses,
  coalesce((SELECT sum(bytes_transferred::HUGEINT) FROM d WHERE d.user_id = i.user_id), 0)::DECIMAL(38,0)
    AS total_bytes,
  (SELECT count(*) FROM p WHERE p.admin_user = i.user_id) AS changes_made,
  (SELECT count(*) FROM p WHERE p.target_user = i.user_id) AS changes_received
FROM ids i LEFT JOIN uniq u ON u.user_id = i.user_id
WHERE i.user_id IS NOT NULL
