SELECT c.course_id, c.course_code, c.title
FROM courses c
WHERE lower(rtrim(c.status)) = 'published'
  AND NOT EXISTS (SELECT 1 FROM modules m WHERE m.course_id = c.course_id)
