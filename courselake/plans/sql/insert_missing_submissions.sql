SELECT DISTINCT a.assignment_id, e.student_id, a.deadline < TIMESTAMP '2026-03-01' AS is_late,
       CASE WHEN a.deadline < TIMESTAMP '2026-03-01' AND lower(rtrim(a.late_policy)) = 'rejectlate'
            THEN 'Rejected' ELSE 'Submitted' END AS status
FROM enrollments e JOIN assignments a USING (course_id)
WHERE lower(rtrim(e.status)) IN ('active', 'completed')
  AND NOT EXISTS (SELECT 1 FROM submissions s
                  WHERE s.assignment_id = a.assignment_id AND s.student_id = e.student_id AND s.attempt = 1)
