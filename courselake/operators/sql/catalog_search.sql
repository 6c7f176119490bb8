WITH cat AS (
  SELECT c.course_id, c.course_code, c.title, c.level, c.status, k.category_name,
         u.full_name AS instructor_name,
         COALESCE(es.n, 0) AS enrolled_students, COALESCE(ms.n, 0) AS module_count, c.description
  FROM courses c
  JOIN users u ON u.user_id = c.instructor_id
  LEFT JOIN categories k ON k.category_id = c.category_id
  LEFT JOIN (SELECT course_id, count(DISTINCT student_id) AS n FROM enrollments GROUP BY 1) es ON es.course_id = c.course_id
  LEFT JOIN (SELECT course_id, count(DISTINCT module_id) AS n FROM modules GROUP BY 1) ms ON ms.course_id = c.course_id)
SELECT course_id, course_code, title, level, status, category_name, instructor_name, enrolled_students, module_count
FROM cat
WHERE (title ILIKE '%data%' OR course_code ILIKE '%data%')
  AND lower(rtrim(level)) = 'beginner'
  AND lower(rtrim(status)) = 'published'
