-- Resources whose accesses carry at least two of: sensitive, plain, untagged.
WITH per AS (
  SELECT resource,
    count(*) AS accesses,
    count(*) FILTER (WHERE is_sensitive) AS sensitive_accesses,
    count(*) FILTER (WHERE NOT is_sensitive) AS plain_accesses,
    count(*) FILTER (WHERE is_sensitive IS NULL) AS untagged_accesses,
    max(ts) FILTER (WHERE is_sensitive) AS last_sensitive_ts,
    max(ts) FILTER (WHERE NOT is_sensitive) AS last_plain_ts
  FROM data_access_logs WHERE resource IS NOT NULL GROUP BY resource
)
SELECT resource, accesses, sensitive_accesses, plain_accesses, untagged_accesses,
  sensitive_accesses >= plain_accesses AS usual_sensitive,
  accesses - CASE WHEN sensitive_accesses >= plain_accesses THEN sensitive_accesses
                  ELSE plain_accesses END AS disagreeing_accesses,
  last_sensitive_ts, last_plain_ts
FROM per
WHERE (sensitive_accesses > 0)::int + (plain_accesses > 0)::int + (untagged_accesses > 0)::int >= 2
