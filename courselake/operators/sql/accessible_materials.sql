WITH acc AS (
  SELECT DISTINCT student_id, course_id FROM enrollments WHERE lower(rtrim(status)) IN ('active', 'completed')),
mat AS (SELECT course_id, unnest(materials) AS m FROM modules)
SELECT DISTINCT acc.student_id, mat.m.material_id AS material_id, c.course_id, c.title AS course_title,
       mat.m.title AS title, mat.m.material_type AS material_type, mat.m.content_url AS content_url
FROM acc
JOIN courses c ON c.course_id = acc.course_id
JOIN mat ON mat.course_id = c.course_id
