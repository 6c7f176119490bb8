SELECT c.course_id, c.title AS course_title, st.user_id AS student_id, st.full_name AS student_name,
       a.assignment_id, a.title AS assignment_title, a.atype, a.max_score,
       s.submission_id, s.submitted_at, s.is_late, s.status AS submission_status,
       g.grade_id, g.score, g.feedback, g.graded_at, gb.full_name AS graded_by_name
FROM submissions s
JOIN assignments a ON a.assignment_id = s.assignment_id
JOIN courses c ON c.course_id = a.course_id
JOIN users st ON st.user_id = s.student_id
LEFT JOIN (SELECT DISTINCT * FROM grades) g ON g.submission_id = s.submission_id
LEFT JOIN users gb ON gb.user_id = g.graded_by
