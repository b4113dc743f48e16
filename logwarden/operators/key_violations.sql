-- NULL or repeated keys of the two dimensions.
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS copies
FROM users GROUP BY user_id HAVING user_id IS NULL OR count(*) >= 2
UNION ALL
SELECT 'ip_geolocation', ip, count(*)
FROM ip_geolocation GROUP BY ip HAVING ip IS NULL OR count(*) >= 2
