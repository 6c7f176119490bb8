WITH req AS (
  SELECT DISTINCT student_id, course_id FROM recommendations WHERE lower(rtrim(status)) = 'clicked')
SELECT r.student_id, r.course_id,
       CASE WHEN EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = r.student_id AND e.course_id = r.course_id)
              THEN 'already_enrolled'
            WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.student_id AND lower(rtrim(u.role)) = 'student')
              THEN 'not_student'
            WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = r.course_id
                             AND lower(rtrim(c.status)) = 'published')
              THEN 'course_not_published'
            ELSE 'enrolled' END AS outcome
FROM req r
