WITH q AS (SELECT unnest(questions) AS q FROM assignments)
SELECT 'users' AS entity, (SELECT count(*) FROM users) AS rows
UNION ALL SELECT 'categories', (SELECT count(*) FROM categories)
UNION ALL SELECT 'courses', (SELECT count(*) FROM courses)
UNION ALL SELECT 'modules', (SELECT count(*) FROM modules)
UNION ALL SELECT 'materials', (SELECT CAST(COALESCE(sum(len(materials)), 0) AS BIGINT) FROM modules)
UNION ALL SELECT 'enrollments', (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments))
UNION ALL SELECT 'assignments', (SELECT count(*) FROM assignments)
UNION ALL SELECT 'questions', (SELECT count(*) FROM q)
UNION ALL SELECT 'question_options', (SELECT CAST(COALESCE(sum(len(q.options)), 0) AS BIGINT) FROM q)
UNION ALL SELECT 'submissions', (SELECT count(*) FROM submissions)
UNION ALL SELECT 'student_answers', (SELECT CAST(COALESCE(sum(len(answers)), 0) AS BIGINT) FROM submissions)
UNION ALL SELECT 'grades', (SELECT count(*) FROM (SELECT DISTINCT * FROM grades))
UNION ALL SELECT 'forum_threads', (SELECT count(DISTINCT thread_id) FROM forum_posts)
UNION ALL SELECT 'forum_posts', (SELECT count(*) FROM forum_posts)
UNION ALL SELECT 'recommendations', (SELECT count(*) FROM recommendations)
UNION ALL SELECT 'interaction_logs', (SELECT count(*) FROM (SELECT DISTINCT * FROM interaction_logs))
UNION ALL SELECT 'certificates', (SELECT count(*) FROM certificates)
