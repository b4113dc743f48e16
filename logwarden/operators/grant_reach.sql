-- Shortest grant chains (at most max_hops) from each admin to every account it reaches.
WITH RECURSIVE edges AS (
  SELECT DISTINCT admin_user AS src, target_user AS dst FROM user_permissions_audit
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
    AND starts_with(trim(regexp_replace(upper(action), ' +', ' ', 'g')), 'GRANT')
    AND admin_user IS NOT NULL AND target_user IS NOT NULL AND admin_user <> target_user
), reach(admin_user, reached_user, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT r.admin_user, e.dst, r.hops + 1
  FROM reach r JOIN edges e ON r.reached_user = e.src
  WHERE r.hops < {max_hops}
)
SELECT admin_user, reached_user, min(hops)::INTEGER AS hops
FROM reach WHERE admin_user <> reached_user GROUP BY 1, 2
