-- The k resources with most bytes read or exported in the last 7 days.
SELECT row_number() OVER (ORDER BY total_bytes DESC, resource ASC NULLS LAST)::INTEGER AS rank,
       resource, total_bytes, distinct_users, access_count
FROM (
  SELECT resource, sum(bytes_transferred::HUGEINT)::DECIMAL(38,0) AS total_bytes,
         count(DISTINCT user_id) AS distinct_users, count(*) AS access_count
  FROM data_access_logs
  WHERE ts >= TIMESTAMPTZ '{as_of}' - INTERVAL '7 days'
    AND operation_type IN ('EXPORT', 'READ')
  GROUP BY resource
)
QUALIFY rank <= {k}
