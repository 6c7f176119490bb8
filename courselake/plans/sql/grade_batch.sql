WITH g AS (SELECT DISTINCT * FROM grades),
r AS (
  SELECT g.*, s.status AS stored_status,
         CASE WHEN s.submission_id IS NULL THEN 'unknown_submission'
              WHEN g.score < 0 THEN 'negative_score'
              WHEN g.graded_by IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM users u WHERE u.user_id = g.graded_by
                     AND lower(rtrim(u.role)) IN ('instructor', 'admin')) THEN 'grader_not_staff'
              WHEN g.score > a.max_score THEN 'score_above_max'
              WHEN NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = s.student_id AND e.course_id = a.course_id
                               AND lower(rtrim(e.status)) IN ('active', 'completed')) THEN 'not_enrolled'
              ELSE 'accepted' END AS outcome
  FROM g
  LEFT JOIN submissions s ON s.submission_id = g.submission_id
  LEFT JOIN assignments a ON a.assignment_id = s.assignment_id)
SELECT submission_id, grade_id, score, graded_by, graded_at,
       CASE WHEN lower(rtrim(stored_status)) = 'rejected' THEN 'Rejected' ELSE 'Graded' END AS submission_status
FROM r
WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY graded_at DESC, grade_id DESC) = 1
