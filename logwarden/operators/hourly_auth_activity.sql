-- Login attempts per UTC hour and stored event type.
SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS attempts,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT source_ip) AS distinct_ips
FROM auth_logs
WHERE ts IS NOT NULL
GROUP BY 1, 2
