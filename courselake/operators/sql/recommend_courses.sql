WITH st AS (SELECT user_id AS student_id FROM users WHERE lower(rtrim(role)) = 'student'),
cats AS (
  SELECT DISTINCT e.student_id, c.category_id
  FROM enrollments e JOIN courses c ON c.course_id = e.course_id
  WHERE c.category_id IS NOT NULL AND e.student_id IN (SELECT student_id FROM st)),
pop AS (SELECT course_id, count(DISTINCT enrollment_id) AS popularity FROM enrollments GROUP BY 1),
cand AS (
  SELECT cats.student_id, c.course_id, COALESCE(pop.popularity, 0) AS popularity
  FROM cats
  JOIN courses c ON c.category_id = cats.category_id AND lower(rtrim(c.status)) = 'published'
  LEFT JOIN pop ON pop.course_id = c.course_id
  WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.student_id = cats.student_id AND e.course_id = c.course_id)
    AND NOT EXISTS (SELECT 1 FROM recommendations r WHERE r.student_id = cats.student_id AND r.course_id = c.course_id
                    AND lower(rtrim(r.status)) IN ('shown', 'clicked', 'enrolled')))
SELECT student_id, course_id,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY popularity DESC, course_id) AS INTEGER) AS rank,
       popularity,
       CAST(CAST((2 * (2 * popularity + 1) * 10000 + 2 * (popularity + 1)) // (4 * (popularity + 1)) AS DECIMAL(18, 0))
            * 0.0001 AS DECIMAL(5, 4)) AS score
FROM cand
QUALIFY rank <= 5
