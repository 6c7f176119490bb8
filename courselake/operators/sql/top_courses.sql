WITH e AS (SELECT DISTINCT * FROM enrollments),
grp AS (
  SELECT c.course_code, c.title, u.full_name AS instructor,
         count(e.enrollment_id) AS enrollments,
         count(e.enrollment_id) FILTER (WHERE lower(rtrim(e.status)) = 'completed') AS completed
  FROM courses c JOIN users u ON u.user_id = c.instructor_id
  LEFT JOIN e ON e.course_id = c.course_id
  GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY enrollments DESC, course_code, title, instructor) AS INTEGER) AS rank,
       course_code, title, instructor, enrollments, completed
FROM grp
QUALIFY rank <= 8
