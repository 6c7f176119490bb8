WITH l AS (SELECT DISTINCT * FROM interaction_logs)
SELECT l.session_id, u.full_name AS user_name, min(l.created_at) AS session_start, max(l.created_at) AS session_end,
       CAST(epoch(date_trunc('second', max(l.created_at))) - epoch(date_trunc('second', min(l.created_at))) AS BIGINT)
         AS session_length_sec
FROM l LEFT JOIN users u ON u.user_id = l.user_id
GROUP BY l.session_id, u.full_name
