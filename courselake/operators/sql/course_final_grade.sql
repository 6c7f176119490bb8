WITH pairs AS (SELECT DISTINCT student_id, course_id FROM enrollments),
na AS (SELECT course_id, count(*) AS n FROM assignments GROUP BY 1),
best AS (
  SELECT s.student_id, a.course_id, a.assignment_id,
         CASE WHEN a.max_score > 0
              THEN (CAST(max(CAST(g.score * 100 AS BIGINT)) AS HUGEINT) * 100000000000000)
                   // CAST(a.max_score * 100 AS BIGINT)
              ELSE 0 END AS pct_e12
  FROM submissions s
  JOIN grades g ON g.submission_id = s.submission_id
  JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE lower(rtrim(s.status)) = 'graded'
  GROUP BY s.student_id, a.course_id, a.assignment_id, a.max_score),
sums AS (SELECT student_id, course_id, sum(pct_e12) AS x FROM best GROUP BY 1, 2),
final AS (
  SELECT p.student_id, p.course_id, COALESCE(na.n, 0) AS assignments,
         CASE WHEN na.n > 0 THEN CAST(CAST(sign(COALESCE(s.x, 0)) * ((2 * abs(COALESCE(s.x, 0)) + na.n * 10000000000)
              // (2 * na.n * 10000000000)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS final_grade
  FROM pairs p
  LEFT JOIN na ON na.course_id = p.course_id
  LEFT JOIN sums s ON s.student_id = p.student_id AND s.course_id = p.course_id)
SELECT student_id, course_id, assignments, final_grade FROM final
