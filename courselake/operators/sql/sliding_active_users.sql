WITH l AS (SELECT DISTINCT log_id, user_id, created_at FROM interaction_logs),
w AS (
  SELECT date_trunc('hour', l.created_at) - to_hours(k.k) AS ws, l.log_id, l.user_id
  FROM l, range(0, 24) AS k(k))
SELECT ws AS window_start, ws + INTERVAL 24 HOUR AS window_end, count(DISTINCT user_id) AS active_users,
       count(*) AS actions
FROM w GROUP BY ws
