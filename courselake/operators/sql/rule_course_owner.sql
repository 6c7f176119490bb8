SELECT c.course_id, c.instructor_id, u.role
FROM courses c JOIN users u ON u.user_id = c.instructor_id
WHERE lower(rtrim(u.role)) <> 'instructor'
