SELECT CAST(row_number() OVER (ORDER BY c.issued_at DESC, c.certificate_id DESC) AS INTEGER) AS rank,
       c.certificate_id, c.certificate_code, c.final_score, c.issued_at, u.full_name AS student_name,
       co.title AS course_title
FROM certificates c
JOIN users u ON u.user_id = c.student_id
JOIN courses co ON co.course_id = c.course_id
QUALIFY rank <= 8
