SELECT DISTINCT student_id, course_id
FROM enrollments
WHERE lower(rtrim(status)) IN ('active', 'completed')
