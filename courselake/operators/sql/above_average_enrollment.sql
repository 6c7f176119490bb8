-- Courses with more enrollments than the average course.
WITH counts AS (
    SELECT c.course_id, (SELECT count(*) FROM (SELECT DISTINCT enrollment_id, course_id FROM enrollments) e WHERE e.course_id = c.course_id) AS enrollments
    FROM courses c)
SELECT course_id, enrollments, (SELECT sum(enrollments)::DOUBLE / count(*) FROM counts) AS average
FROM counts
WHERE enrollments * (SELECT count(*) FROM counts) > (SELECT sum(enrollments) FROM counts)
