SELECT c.certificate_id, c.certificate_code, c.student_id, c.course_id, st.full_name AS student_name,
       co.course_code, co.title AS course_title, ins.full_name AS instructor_name, c.final_score, c.issued_at,
       printf('%.1f', CAST(c.final_score AS DOUBLE)) || '%' AS score_text,
       strftime(c.issued_at, '%d/%m/%Y') AS issued_text
FROM certificates c
JOIN users st ON st.user_id = c.student_id
JOIN courses co ON co.course_id = c.course_id
JOIN users ins ON ins.user_id = co.instructor_id
