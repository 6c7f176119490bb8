WITH del AS (SELECT module_id, course_id FROM modules WHERE len(materials) = 0)
SELECT c.course_id, count(*) AS deleted_modules
FROM courses c JOIN del ON del.course_id = c.course_id
WHERE lower(rtrim(c.status)) = 'published'
  AND NOT EXISTS (SELECT 1 FROM modules m WHERE m.course_id = c.course_id
                  AND m.module_id NOT IN (SELECT module_id FROM del))
GROUP BY c.course_id
