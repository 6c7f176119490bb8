SELECT course_id, outcome,
       CASE outcome WHEN 'accepted' THEN status WHEN 'no_module' THEN 'Draft' END AS status
FROM (
  SELECT course_id, status,
         CASE WHEN instructor_id NOT IN (SELECT user_id FROM users WHERE lower(rtrim(role)) = 'instructor')
              THEN 'wrong_owner'
              WHEN lower(rtrim(status)) = 'published' AND course_id NOT IN (SELECT course_id FROM modules)
              THEN 'no_module' ELSE 'accepted' END AS outcome
  FROM courses)
