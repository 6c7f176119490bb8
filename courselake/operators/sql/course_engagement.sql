WITH place AS (
  SELECT 'course' AS kind, course_id AS entity_id, course_id FROM courses
  UNION ALL SELECT 'assignment', assignment_id, course_id FROM assignments
  UNION ALL SELECT 'material', m.material_id, course_id FROM (SELECT course_id, unnest(materials) AS m FROM modules)
  UNION ALL SELECT 'thread', thread_id, course_id FROM (
    SELECT thread_id, course_id, row_number() OVER (PARTITION BY thread_id ORDER BY created_at, post_id) AS n
    FROM forum_posts) WHERE n = 1),
seen AS (
  SELECT p.course_id, l.user_id, l.duration_sec
  FROM (SELECT DISTINCT * FROM interaction_logs) l
  JOIN place p ON p.kind = lower(rtrim(l.entity_type)) AND p.entity_id = l.entity_id),
access AS (SELECT DISTINCT course_id, student_id FROM enrollments WHERE lower(rtrim(status)) IN ('active', 'completed'))
SELECT c.course_id,
       (SELECT count(*) FROM seen s WHERE s.course_id = c.course_id) AS actions,
       (SELECT count(DISTINCT user_id) FROM seen s WHERE s.course_id = c.course_id) AS active_users,
       (SELECT COALESCE(sum(duration_sec), 0) FROM seen s WHERE s.course_id = c.course_id) AS total_duration_sec,
       (SELECT count(*) FROM access a WHERE a.course_id = c.course_id) AS students,
       (SELECT count(*) FROM access a ANTI JOIN seen s ON s.course_id = a.course_id AND s.user_id = a.student_id
        WHERE a.course_id = c.course_id) AS silent_students
FROM courses c
