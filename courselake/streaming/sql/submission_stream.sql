WITH o AS (
  SELECT s.submission_id, s.submitted_at, a.deadline, a.late_policy,
         CASE WHEN a.assignment_id IS NULL THEN 'unknown_assignment'
              WHEN NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id AND e.course_id = a.course_id
                               AND lower(rtrim(e.status)) IN ('active', 'completed')) THEN 'not_enrolled'
              ELSE 'accepted' END AS outcome
  FROM submissions s LEFT JOIN assignments a ON a.assignment_id = s.assignment_id)
SELECT submission_id, outcome,
       CASE WHEN outcome = 'accepted' THEN submitted_at > deadline END AS is_late,
       CASE WHEN outcome = 'accepted' THEN
         CASE WHEN submitted_at > deadline AND lower(rtrim(late_policy)) = 'rejectlate' THEN 'Rejected'
              ELSE 'Submitted' END END AS status
FROM o
