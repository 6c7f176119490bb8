SELECT DISTINCT k.category_name
FROM courses c
JOIN users u ON u.user_id = c.instructor_id
JOIN categories k ON k.category_id = c.category_id
