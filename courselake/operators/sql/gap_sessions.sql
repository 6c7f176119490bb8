WITH l AS (SELECT DISTINCT log_id, user_id, created_at FROM interaction_logs WHERE user_id IS NOT NULL),
m AS (
  SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS st
  FROM l WINDOW w AS (PARTITION BY user_id ORDER BY created_at, log_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY created_at, log_id ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS actions,
       CAST(epoch(date_trunc('second', max(created_at))) - epoch(date_trunc('second', min(created_at))) AS BIGINT)
         AS length_sec
FROM s GROUP BY user_id, sid
