-- Ids in the logs that the user directory lacks, with the one account each can stand for.
WITH used AS (
  SELECT 'auth_logs' AS table_name, 'user_id' AS column_name, user_id AS spelling FROM auth_logs
  UNION ALL SELECT 'data_access_logs', 'user_id', user_id FROM data_access_logs
  UNION ALL SELECT 'user_permissions_audit', 'admin_user', admin_user FROM user_permissions_audit
  UNION ALL SELECT 'user_permissions_audit', 'target_user', target_user FROM user_permissions_audit
), odd AS (
  SELECT table_name, column_name, spelling, count(*) AS row_count,
         regexp_replace(spelling, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS bare
  FROM used
  WHERE spelling IS NOT NULL AND spelling NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  GROUP BY table_name, column_name, spelling
), accounts AS (
  SELECT DISTINCT user_id, regexp_replace(user_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS bare
  FROM users WHERE user_id IS NOT NULL
)
SELECT o.table_name, o.column_name, o.spelling,
       CASE WHEN count(a.user_id) = 1 THEN min(a.user_id) END AS account,
       count(a.user_id) AS candidates, o.row_count
FROM odd o LEFT JOIN accounts a
  ON translate(a.bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(o.bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY o.table_name, o.column_name, o.spelling, o.row_count
