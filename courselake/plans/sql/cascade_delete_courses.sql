WITH tg AS (SELECT course_id FROM courses WHERE lower(rtrim(status)) = 'archived'),
q AS (SELECT a.course_id, unnest(a.questions) AS q FROM assignments a),
qs AS (SELECT course_id, q.question_id AS question_id, q.options AS options FROM q),
os AS (SELECT course_id, o.option_id AS option_id FROM (SELECT course_id, unnest(options) AS o FROM qs)),
ans AS (SELECT a.question_id, a.selected_option_id FROM (SELECT unnest(answers) AS a FROM submissions)),
bl AS (
  SELECT course_id FROM tg
  WHERE course_id IN (SELECT course_id FROM enrollments)
     OR course_id IN (SELECT course_id FROM certificates)
     OR course_id IN (SELECT course_id FROM recommendations)
     OR course_id IN (SELECT a.course_id FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id)
     OR course_id IN (SELECT qs.course_id FROM ans JOIN qs ON qs.question_id = ans.question_id)
     OR course_id IN (SELECT os.course_id FROM ans JOIN os ON os.option_id = ans.selected_option_id)),
del AS (SELECT course_id FROM tg WHERE course_id NOT IN (SELECT course_id FROM bl)),
th AS (
  SELECT thread_id, course_id FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY created_at, post_id) = 1)
SELECT 'courses' AS entity, (SELECT count(*) FROM del) AS deleted
UNION ALL SELECT 'modules', (SELECT count(*) FROM modules WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'materials', (SELECT CAST(COALESCE(sum(len(materials)), 0) AS BIGINT) FROM modules
                               WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'assignments', (SELECT count(*) FROM assignments WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'questions', (SELECT count(*) FROM qs WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'question_options', (SELECT count(*) FROM os WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'forum_threads', (SELECT count(*) FROM th WHERE course_id IN (SELECT course_id FROM del))
UNION ALL SELECT 'forum_posts', (SELECT count(*) FROM forum_posts
                                 WHERE thread_id IN (SELECT thread_id FROM th WHERE course_id IN (SELECT course_id FROM del)))
UNION ALL SELECT 'blocked_courses', (SELECT count(*) FROM bl)
