-- The directory after merging the user rows into an empty one: ids given
-- with a single distinct set of attributes, once each.
WITH d AS (SELECT DISTINCT * FROM users WHERE user_id IS NOT NULL)
SELECT * FROM d WHERE (SELECT count(*) FROM d e WHERE e.user_id = d.user_id) = 1
