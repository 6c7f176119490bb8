SELECT DISTINCT g.grade_id, g.submission_id, g.graded_by, u.role
FROM grades g JOIN users u ON u.user_id = g.graded_by
WHERE lower(rtrim(u.role)) NOT IN ('instructor', 'admin')
