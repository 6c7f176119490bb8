SELECT DISTINCT e.enrollment_id, e.student_id, e.course_id, u.role
FROM enrollments e JOIN users u ON u.user_id = e.student_id
WHERE lower(rtrim(u.role)) <> 'student'
