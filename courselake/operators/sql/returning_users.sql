WITH seen AS (SELECT DISTINCT user_id, date_trunc('month', created_at)::date AS month FROM interaction_logs WHERE user_id IS NOT NULL),
first AS (SELECT user_id, min(month) AS cohort_month FROM seen GROUP BY user_id),
cohorts AS (SELECT cohort_month, count(*) AS users FROM first GROUP BY cohort_month),
later AS (
  SELECT cohort_month, users, unnest(range(date_diff('month', cohort_month, (SELECT max(created_at)::date FROM interaction_logs)) + 1)) AS months_later
  FROM cohorts),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS active
  FROM seen JOIN first USING (user_id) GROUP BY ALL)
SELECT cohort_month, months_later, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS share
FROM later LEFT JOIN active USING (cohort_month, months_later)
