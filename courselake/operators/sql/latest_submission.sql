WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY assignment_id, student_id ORDER BY attempt DESC, submission_id DESC) AS rn
  FROM submissions),
g AS (
  SELECT submission_id, score,
         row_number() OVER (PARTITION BY submission_id ORDER BY graded_at DESC, grade_id DESC) AS rn
  FROM grades)
SELECT l.assignment_id, l.student_id, l.submission_id, l.attempt, l.status, l.is_late, l.submitted_at, g.score
FROM l LEFT JOIN g ON g.submission_id = l.submission_id AND g.rn = 1
WHERE l.rn = 1
