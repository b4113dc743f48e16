-- Values breaking the privilege-level and login event-type rules.
SELECT 'users' AS table_name, 'privilege_level_nonnegative' AS rule_name,
       CAST(privilege_level AS VARCHAR) AS bad_value, count(*) AS row_count
FROM users WHERE privilege_level < 0 GROUP BY 3
UNION ALL
SELECT 'auth_logs', 'event_type_allowed', event_type, count(*)
FROM auth_logs WHERE event_type NOT IN ('LOGIN_FAILED', 'LOGIN_SUCCESS') GROUP BY 3
