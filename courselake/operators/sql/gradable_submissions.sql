SELECT s.submission_id, g.grade_id, c.instructor_id, c.title AS course_title, a.title AS assignment_title,
       a.max_score, st.full_name AS student_name, s.status, s.is_late, s.submitted_at, g.score, g.feedback
FROM submissions s
JOIN assignments a ON a.assignment_id = s.assignment_id
JOIN courses c ON c.course_id = a.course_id
JOIN users st ON st.user_id = s.student_id
LEFT JOIN (SELECT DISTINCT * FROM grades) g ON g.submission_id = s.submission_id
