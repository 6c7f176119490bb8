SELECT student_id, course_id, enrollment_id, enroll_date, status
FROM enrollments
QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY enroll_date, enrollment_id) = 1
