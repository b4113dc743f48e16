-- Users whose id is present, occurs once, and whose level is not negative.
SELECT * FROM users u
WHERE user_id IS NOT NULL
  AND (SELECT count(*) FROM users v WHERE v.user_id = u.user_id) = 1
  AND (privilege_level IS NULL OR privilege_level >= 0)
