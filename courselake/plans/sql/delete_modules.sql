WITH m AS (
  SELECT module_id, course_id, instructor_id, len(materials) = 0 AS wanted, lower(rtrim(status)) = 'published' AS live
  FROM modules JOIN courses USING (course_id)),
emptied AS (SELECT instructor_id FROM m WHERE live GROUP BY course_id, instructor_id HAVING bool_and(wanted))
SELECT module_id, course_id, instructor_id,
       CASE WHEN instructor_id IN (SELECT instructor_id FROM emptied) THEN 'refused' ELSE 'deleted' END AS outcome
FROM m WHERE wanted
