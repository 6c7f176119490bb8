SELECT DISTINCT e.enrollment_id, e.student_id, e.course_id, c.status AS course_status
FROM enrollments e JOIN courses c ON c.course_id = e.course_id
WHERE lower(rtrim(c.status)) <> 'published'
