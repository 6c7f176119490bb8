-- For every student the smallest published course without an enrollment of theirs.
SELECT u.user_id AS student_id, min(c.course_id) FILTER (WHERE e.student_id IS NULL) AS course_id
FROM (SELECT user_id FROM users WHERE lower(rtrim(role, ' ')) = 'student') u
LEFT JOIN (SELECT course_id FROM courses WHERE lower(rtrim(status, ' ')) = 'published') c ON true
LEFT JOIN (SELECT DISTINCT student_id, course_id FROM enrollments) e ON e.student_id = u.user_id AND e.course_id = c.course_id
GROUP BY u.user_id
