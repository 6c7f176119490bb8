WITH req AS (
  SELECT DISTINCT log_id, entity_id AS assignment_id, user_id AS student_id, created_at AS submitted_at
  FROM interaction_logs
  WHERE lower(rtrim(action_type)) = 'submit' AND lower(rtrim(entity_type)) = 'assignment'
    AND user_id IS NOT NULL AND entity_id IS NOT NULL),
o AS (
  SELECT r.*, a.deadline, a.late_policy,
         CASE WHEN a.assignment_id IS NULL THEN 'unknown_assignment'
              WHEN NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = r.student_id AND e.course_id = a.course_id
                               AND lower(rtrim(e.status)) IN ('active', 'completed')) THEN 'not_enrolled'
              ELSE 'accepted' END AS outcome
  FROM req r LEFT JOIN assignments a ON a.assignment_id = r.assignment_id),
prev AS (SELECT assignment_id, student_id, max(attempt) AS last FROM submissions GROUP BY 1, 2),
ranked AS (
  SELECT o.*, row_number() OVER (PARTITION BY o.assignment_id, o.student_id, o.outcome
                                 ORDER BY o.submitted_at, o.log_id) AS k
  FROM o)
SELECT r.log_id, r.assignment_id, r.student_id, r.outcome,
       CASE WHEN r.outcome = 'accepted' THEN CAST(COALESCE(p.last, 0) + r.k AS INTEGER) END AS attempt,
       CASE WHEN r.outcome = 'accepted' THEN r.submitted_at > r.deadline END AS is_late,
       CASE WHEN r.outcome = 'accepted' THEN
         CASE WHEN r.submitted_at > r.deadline AND lower(rtrim(r.late_policy)) = 'rejectlate' THEN 'Rejected'
              ELSE 'Submitted' END END AS status
FROM ranked r LEFT JOIN prev p ON p.assignment_id = r.assignment_id AND p.student_id = r.student_id
