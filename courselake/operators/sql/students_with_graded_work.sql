SELECT s.student_id, count(DISTINCT s.submission_id) AS graded_submissions
FROM submissions s
WHERE EXISTS (SELECT 1 FROM grades g WHERE g.submission_id = s.submission_id)
GROUP BY s.student_id
