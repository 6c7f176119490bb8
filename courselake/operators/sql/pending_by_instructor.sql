WITH g AS (SELECT DISTINCT * FROM grades)
SELECT c.instructor_id,
       count(*) AS total,
       count(*) FILTER (WHERE g.grade_id IS NULL AND s.status = 'Submitted') AS pending
FROM submissions s
JOIN assignments a ON a.assignment_id = s.assignment_id
JOIN courses c ON c.course_id = a.course_id
JOIN users u ON u.user_id = s.student_id
LEFT JOIN g ON g.submission_id = s.submission_id
GROUP BY c.instructor_id
