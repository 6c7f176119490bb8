SELECT student_id FROM enrollments
INTERSECT
SELECT student_id FROM certificates
