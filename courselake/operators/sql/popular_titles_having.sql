SELECT c.title, count(*) AS enrollments
FROM (SELECT DISTINCT * FROM enrollments) e
JOIN courses c ON c.course_id = e.course_id
GROUP BY c.title
HAVING count(*) > 3
