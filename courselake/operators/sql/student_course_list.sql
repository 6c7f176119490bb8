SELECT DISTINCT e.enrollment_id, e.student_id, u.full_name AS student_name, e.course_id, c.title AS course_title, e.status
FROM enrollments e
JOIN users u ON u.user_id = e.student_id
JOIN courses c ON c.course_id = e.course_id
