WITH l AS (SELECT DISTINCT * FROM interaction_logs),
agg AS (
  SELECT CAST(created_at AS DATE) AS event_date, count(DISTINCT user_id) AS active_users,
         count(DISTINCT session_id) AS sessions, count(*) AS total_actions,
         CAST(sum(COALESCE(duration_sec, 0)) AS BIGINT) AS total_duration_sec
  FROM l GROUP BY 1)
SELECT *, CAST(CAST(sign(total_duration_sec) * ((2 * abs(total_duration_sec * 100) + total_actions) // (2 * total_actions))
                    AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(8, 2)) AS avg_action_sec
FROM agg
