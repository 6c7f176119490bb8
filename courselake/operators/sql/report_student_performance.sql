WITH e AS (SELECT DISTINCT student_id, course_id, status FROM enrollments),
grp AS (
  SELECT e.student_id, u.full_name AS student_name, e.course_id, c.title AS course_title, e.status AS enroll_status
  FROM e JOIN users u ON u.user_id = e.student_id JOIN courses c ON c.course_id = e.course_id),
na AS (SELECT course_id, count(*) AS n FROM assignments GROUP BY 1),
gr AS (
  SELECT s.student_id, a.course_id, count(DISTINCT g.grade_id) AS n, sum(CAST(g.score * 100 AS BIGINT)) AS cents
  FROM (SELECT DISTINCT * FROM grades) g
  JOIN submissions s ON s.submission_id = g.submission_id
  JOIN assignments a ON a.assignment_id = s.assignment_id
  GROUP BY 1, 2),
done AS (
  SELECT s.student_id, a.course_id, count(DISTINCT s.assignment_id) AS d
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE lower(rtrim(s.status)) = 'graded'
  GROUP BY 1, 2)
SELECT grp.student_id, grp.student_name, grp.course_id, grp.course_title, grp.enroll_status,
       COALESCE(na.n, 0) AS total_assignments, COALESCE(gr.n, 0) AS graded_count,
       CASE WHEN gr.n > 0 THEN CAST(CAST(sign(gr.cents) * ((2 * abs(gr.cents) + gr.n) // (2 * gr.n)) AS DECIMAL(18, 0))
                                    * 0.01 AS DECIMAL(5, 2)) END AS avg_score,
       CASE WHEN COALESCE(na.n, 0) = 0 THEN CAST(0 AS DECIMAL(5, 2))
            ELSE CAST(CAST((20000 * COALESCE(done.d, 0) + na.n) // (2 * na.n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS progress_pct
FROM grp
LEFT JOIN na ON na.course_id = grp.course_id
LEFT JOIN gr ON gr.student_id = grp.student_id AND gr.course_id = grp.course_id
LEFT JOIN done ON done.student_id = grp.student_id AND done.course_id = grp.course_id
