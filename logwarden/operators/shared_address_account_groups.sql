-- Connected components of accounts linked by shared non-gateway login addresses.
WITH RECURSIVE edges AS (
  SELECT DISTINCT user_id, source_ip FROM auth_logs
  WHERE event_type = 'LOGIN_SUCCESS' AND user_id IS NOT NULL AND source_ip IS NOT NULL
    AND ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{lookback_days} days'
), links AS (
  SELECT e.user_id, e.source_ip FROM edges e
  WHERE (SELECT count(*) FROM edges f WHERE f.source_ip = e.source_ip) <= {max_users_per_ip}
), pairs AS (
  SELECT DISTINCT a.user_id AS u, b.user_id AS v
  FROM links a JOIN links b ON a.source_ip = b.source_ip
), walk(u, v) AS (
  SELECT user_id, user_id FROM edges
  UNION
  SELECT w.u, p.v FROM walk w JOIN pairs p ON w.v = p.u
), groups AS (
  SELECT u AS user_id, min(v) AS group_id FROM walk GROUP BY u
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
