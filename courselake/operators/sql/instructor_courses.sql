WITH e AS (
  SELECT course_id, count(*) AS n,
         count(*) FILTER (WHERE lower(rtrim(status)) = 'completed') AS done
  FROM (SELECT DISTINCT * FROM enrollments) GROUP BY 1),
a AS (SELECT course_id, count(*) AS n FROM assignments GROUP BY 1)
SELECT c.course_id, c.instructor_id, c.course_code, c.title, c.status,
       COALESCE(e.n, 0) AS enrollments, COALESCE(e.done, 0) AS completed, COALESCE(a.n, 0) AS assignments
FROM courses c
LEFT JOIN e ON e.course_id = c.course_id
LEFT JOIN a ON a.course_id = c.course_id
