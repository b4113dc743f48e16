-- Grants revoked (same kind, target and object) less than max_hours later.
WITH c AS (
  SELECT ts, admin_user, target_user, object,
         trim(regexp_replace(upper(action), ' +', ' ', 'g')) AS act
  FROM user_permissions_audit
  WHERE ts IS NOT NULL AND target_user IS NOT NULL AND object IS NOT NULL
), k AS (
  SELECT *,
    CASE WHEN act IN ('GRANT ROLE', 'REVOKE ROLE') THEN 'role'
         WHEN act IN ('GRANT ADMIN OPTION', 'REVOKE ADMIN OPTION') THEN 'admin option'
         WHEN act IN ('ADD TO GROUP', 'REMOVE FROM GROUP') THEN 'group' END AS kind,
    act IN ('GRANT ROLE', 'GRANT ADMIN OPTION', 'ADD TO GROUP') AS giving
  FROM c
), g AS (
  SELECT DISTINCT ts AS grant_ts, admin_user AS grant_admin, target_user, object, kind
  FROM k
  WHERE kind IS NOT NULL AND giving
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
), r AS (
  SELECT ts AS revoke_ts, admin_user AS revoke_admin, target_user, object, kind
  FROM k WHERE kind IS NOT NULL AND NOT giving
), m AS (
  SELECT g.*, r.revoke_ts, r.revoke_admin,
    row_number() OVER (PARTITION BY g.grant_ts, g.grant_admin, g.target_user, g.object, g.kind
                       ORDER BY r.revoke_ts, r.revoke_admin NULLS FIRST) AS rn
  FROM g JOIN r ON g.target_user = r.target_user AND g.object = r.object AND g.kind = r.kind
    AND r.revoke_ts > g.grant_ts AND r.revoke_ts < g.grant_ts + INTERVAL '{max_hours} hours'
)
SELECT target_user, object, kind, grant_ts, grant_admin, revoke_ts, revoke_admin,
       (epoch_us(revoke_ts) - epoch_us(grant_ts)) // 1000000 AS held_seconds,
       coalesce(grant_admin = revoke_admin, false) AS same_admin
FROM m WHERE rn = 1
