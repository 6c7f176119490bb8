SELECT s.submission_id, s.assignment_id, s.student_id, a.course_id
FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE NOT EXISTS (
  SELECT 1 FROM enrollments e
  WHERE e.student_id = s.student_id AND e.course_id = a.course_id AND lower(rtrim(e.status)) IN ('active', 'completed'))
