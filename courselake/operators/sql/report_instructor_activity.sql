WITH e AS (SELECT DISTINCT * FROM enrollments),
ins AS (SELECT user_id AS instructor_id, full_name AS instructor FROM users WHERE lower(rtrim(role)) = 'instructor'),
cw AS (
  SELECT c.course_id, c.instructor_id, greatest(COALESCE(n.n, 0), 1) AS w
  FROM courses c LEFT JOIN (SELECT course_id, count(*) AS n FROM e GROUP BY 1) n ON n.course_id = c.course_id),
gs AS (
  SELECT cw.instructor_id, sum(CAST(g.score * 100 AS BIGINT) * cw.w) AS wc, sum(cw.w) AS wn
  FROM (SELECT DISTINCT * FROM grades) g
  JOIN submissions s ON s.submission_id = g.submission_id
  JOIN assignments a ON a.assignment_id = s.assignment_id
  JOIN cw ON cw.course_id = a.course_id
  GROUP BY 1),
owned AS (SELECT instructor_id, count(*) AS n FROM courses GROUP BY 1),
created AS (SELECT c.instructor_id, count(*) AS n FROM assignments a JOIN courses c ON c.course_id = a.course_id GROUP BY 1),
taught AS (SELECT c.instructor_id, count(DISTINCT e.student_id) AS n FROM e JOIN courses c ON c.course_id = e.course_id
           GROUP BY 1)
SELECT i.instructor_id, i.instructor, COALESCE(owned.n, 0) AS courses_owned, COALESCE(created.n, 0) AS assignments_created,
       COALESCE(taught.n, 0) AS students_taught,
       CASE WHEN gs.wn > 0 THEN CAST(CAST(sign(gs.wc) * ((2 * abs(gs.wc) + gs.wn) // (2 * gs.wn)) AS DECIMAL(18, 0))
                                    * 0.01 AS DECIMAL(5, 2)) END AS avg_student_score
FROM ins i
LEFT JOIN owned ON owned.instructor_id = i.instructor_id
LEFT JOIN created ON created.instructor_id = i.instructor_id
LEFT JOIN taught ON taught.instructor_id = i.instructor_id
LEFT JOIN gs ON gs.instructor_id = i.instructor_id
