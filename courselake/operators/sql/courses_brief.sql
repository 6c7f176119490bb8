SELECT course_id, course_code, title, status,
       CAST(row_number() OVER (ORDER BY course_code, course_id) AS INTEGER) AS position
FROM courses
