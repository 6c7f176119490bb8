WITH agg AS (
  SELECT a.assignment_id, a.title, a.atype, a.deadline, a.late_policy,
         count(s.submission_id) AS total_submissions,
         count(s.submission_id) FILTER (WHERE NOT s.is_late) AS on_time,
         count(s.submission_id) FILTER (WHERE s.is_late) AS late,
         count(s.submission_id) FILTER (WHERE lower(rtrim(s.status)) = 'rejected') AS rejected
  FROM assignments a LEFT JOIN submissions s ON s.assignment_id = a.assignment_id
  GROUP BY a.assignment_id, a.title, a.atype, a.deadline, a.late_policy)
SELECT *, CASE WHEN total_submissions > 0 THEN CAST(CAST((20000 * on_time + total_submissions) // (2 * total_submissions) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS on_time_rate_pct
FROM agg
