SELECT DISTINCT g.grade_id, g.submission_id, s.assignment_id, g.score, a.max_score
FROM grades g
JOIN submissions s ON s.submission_id = g.submission_id
JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE g.score > a.max_score
