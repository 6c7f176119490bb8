WITH cat AS (
  SELECT c.course_id, c.course_code, c.title, c.level, c.status, k.category_name,
         u.full_name AS instructor_name,
         COALESCE(es.n, 0) AS enrolled_students, COALESCE(ms.n, 0) AS module_count, c.description
  FROM courses c
  JOIN users u ON u.user_id = c.instructor_id
  LEFT JOIN categories k ON k.category_id = c.category_id
  LEFT JOIN (SELECT course_id, count(DISTINCT student_id) AS n FROM enrollments GROUP BY 1) es ON es.course_id = c.course_id
  LEFT JOIN (SELECT course_id, count(DISTINCT module_id) AS n FROM modules GROUP BY 1) ms ON ms.course_id = c.course_id)
SELECT r.recommendation_id, r.student_id,
       CAST(row_number() OVER (PARTITION BY r.student_id ORDER BY r.score DESC, cat.course_code, r.recommendation_id)
            AS INTEGER) AS rank,
       cat.course_id, cat.course_code, cat.title, cat.level, cat.category_name, cat.instructor_name,
       cat.enrolled_students, cat.module_count, r.score, r.reason
FROM recommendations r
JOIN cat ON cat.course_id = r.course_id
WHERE lower(rtrim(r.status)) IN ('shown', 'clicked')
QUALIFY rank <= 4
