SELECT u.user_id AS student_id, count(r.recommendation_id) AS live, count(r.recommendation_id) > 0 AS has_live
FROM users u
LEFT JOIN recommendations r ON r.student_id = u.user_id AND lower(rtrim(r.status)) IN ('shown', 'clicked')
WHERE lower(rtrim(u.role)) = 'student'
GROUP BY u.user_id
