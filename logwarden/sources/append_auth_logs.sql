-- Rows added and quarantined per daily delivery (rows without ts: one delivery).
SELECT coalesce(strftime(CAST(ts AS DATE), '%Y-%m-%d'), 'no-ts') AS delivery_id,
       count(*) FILTER (WHERE ts IS NOT NULL AND user_id IS NOT NULL AND source_ip IS NOT NULL
                        AND event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS')) AS rows_added,
       count(*) FILTER (WHERE NOT (ts IS NOT NULL AND user_id IS NOT NULL AND source_ip IS NOT NULL
                        AND coalesce(event_type IN ('LOGIN_FAILED', 'LOGIN_SUCCESS'), false)))
         AS rows_quarantined
FROM auth_logs GROUP BY 1
