SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS row_count, 8 AS column_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS distinct_rows
UNION ALL SELECT 'categories', (SELECT count(*) FROM categories), 3, (SELECT count(*) FROM (SELECT DISTINCT * FROM categories))
UNION ALL SELECT 'courses', (SELECT count(*) FROM courses), 10, (SELECT count(*) FROM (SELECT DISTINCT * FROM courses))
UNION ALL SELECT 'modules', (SELECT count(*) FROM modules), 6, (SELECT count(*) FROM (SELECT DISTINCT * FROM modules))
UNION ALL SELECT 'assignments', (SELECT count(*) FROM assignments), 11, (SELECT count(*) FROM (SELECT DISTINCT * FROM assignments))
UNION ALL SELECT 'enrollments', (SELECT count(*) FROM enrollments), 7, (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments))
UNION ALL SELECT 'submissions', (SELECT count(*) FROM submissions), 9, (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions))
UNION ALL SELECT 'grades', (SELECT count(*) FROM grades), 6, (SELECT count(*) FROM (SELECT DISTINCT * FROM grades))
UNION ALL SELECT 'certificates', (SELECT count(*) FROM certificates), 6, (SELECT count(*) FROM (SELECT DISTINCT * FROM certificates))
UNION ALL SELECT 'recommendations', (SELECT count(*) FROM recommendations), 7,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM recommendations))
UNION ALL SELECT 'forum_posts', (SELECT count(*) FROM forum_posts), 9, (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_posts))
UNION ALL SELECT 'interaction_logs', (SELECT count(*) FROM interaction_logs), 9,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM interaction_logs))
