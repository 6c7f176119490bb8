WITH RECURSIVE shared AS (
  SELECT user_id, 'name ' || lower(rtrim(username)) AS value FROM users WHERE rtrim(username) <> ''
  UNION ALL SELECT user_id, 'mail ' || lower(rtrim(email)) FROM users WHERE rtrim(email) <> ''),
linked AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM shared a JOIN shared b USING (value) WHERE a.user_id <> b.user_id),
reached AS (
  SELECT user_id AS a, user_id AS b FROM users
  UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
kept AS (SELECT a AS user_id, min(b) AS kept_user_id FROM reached GROUP BY a),
owned AS (
  SELECT instructor_id AS user_id FROM courses
  UNION ALL SELECT student_id FROM (SELECT DISTINCT * FROM enrollments)
  UNION ALL SELECT student_id FROM submissions
  UNION ALL SELECT student_id FROM certificates
  UNION ALL SELECT student_id FROM recommendations
  UNION ALL SELECT graded_by FROM (SELECT DISTINCT * FROM grades)
  UNION ALL SELECT user_id FROM forum_posts
  UNION ALL SELECT thread_created_by FROM forum_posts
  UNION ALL SELECT user_id FROM (SELECT DISTINCT * FROM interaction_logs)),
counts AS (SELECT user_id, count(*) AS n FROM owned GROUP BY user_id)
SELECT user_id, kept_user_id, CASE WHEN user_id = kept_user_id THEN 0 ELSE coalesce(n, 0) END AS moved
FROM kept LEFT JOIN counts USING (user_id)
