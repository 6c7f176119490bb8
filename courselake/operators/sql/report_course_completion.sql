WITH agg AS (
  SELECT c.course_id, c.course_code, c.title, u.full_name AS instructor,
         count(e.enrollment_id) AS total_enrollments,
         count(e.enrollment_id) FILTER (WHERE lower(rtrim(e.status)) = 'completed') AS completed,
         count(e.enrollment_id) FILTER (WHERE lower(rtrim(e.status)) = 'dropped') AS dropped
  FROM courses c
  JOIN users u ON u.user_id = c.instructor_id
  LEFT JOIN (SELECT DISTINCT * FROM enrollments) e ON e.course_id = c.course_id
  GROUP BY c.course_id, c.course_code, c.title, u.full_name)
SELECT *, CASE WHEN total_enrollments > 0 THEN CAST(CAST((20000 * completed + total_enrollments) // (2 * total_enrollments) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS completion_rate_pct
FROM agg
