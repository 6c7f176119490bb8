WITH pairs AS (SELECT DISTINCT student_id, course_id FROM enrollments),
na AS (SELECT course_id, count(*) AS n FROM assignments GROUP BY 1),
done AS (
  SELECT s.student_id, a.course_id, count(DISTINCT s.assignment_id) AS d
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE lower(rtrim(s.status)) = 'graded'
  GROUP BY 1, 2),
prog AS (
  SELECT p.student_id, p.course_id, COALESCE(na.n, 0) AS total_assignments, COALESCE(done.d, 0) AS done,
         CASE WHEN COALESCE(na.n, 0) = 0 THEN CAST(0 AS DECIMAL(5, 2))
              ELSE CAST(CAST((20000 * COALESCE(done.d, 0) + na.n) // (2 * na.n) AS DECIMAL(18, 0)) * 0.01
                        AS DECIMAL(5, 2)) END AS progress_pct
  FROM pairs p
  LEFT JOIN na ON na.course_id = p.course_id
  LEFT JOIN done ON done.student_id = p.student_id AND done.course_id = p.course_id)
SELECT student_id, course_id, total_assignments, done, progress_pct FROM prog
