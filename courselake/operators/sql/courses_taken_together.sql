WITH taken AS (SELECT DISTINCT student_id, course_id FROM enrollments),
sizes AS (SELECT course_id, count(*) AS n FROM taken GROUP BY 1),
shared AS (
  SELECT a.course_id, b.course_id AS other_course_id, count(*) AS shared
  FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id <> b.course_id GROUP BY 1, 2),
ranked AS (
  SELECT s.course_id, other_course_id, shared, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS similarity
  FROM shared s JOIN sizes x ON x.course_id = s.course_id JOIN sizes y ON y.course_id = s.other_course_id)
SELECT course_id, other_course_id,
       row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, other_course_id) AS rank, shared, similarity
FROM ranked QUALIFY rank <= 5
