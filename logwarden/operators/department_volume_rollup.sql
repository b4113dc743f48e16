-- Bytes, accesses and users by department and operation, with subtotals and total.
WITH uniq AS (
  SELECT user_id, any_value(department) AS department FROM users
  GROUP BY user_id HAVING count(*) = 1
), rows AS (
  SELECT u.department, d.operation_type, d.user_id, d.bytes_transferred::HUGEINT AS b
  FROM data_access_logs d LEFT JOIN uniq u ON d.user_id = u.user_id
  WHERE d.ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '{days} days' AND d.ts < TIMESTAMPTZ '{as_of}'
)
SELECT (2 - grouping(department) - grouping(operation_type))::INTEGER AS level,
       department, operation_type, sum(b)::DECIMAL(38,0) AS total_bytes,
       count(*) AS access_count, count(DISTINCT user_id) AS distinct_users
FROM rows
GROUP BY ROLLUP (department, operation_type)
