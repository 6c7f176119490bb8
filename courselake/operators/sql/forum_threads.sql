WITH p AS (
  SELECT *, count(*) OVER (PARTITION BY thread_id) AS post_count,
         row_number() OVER (PARTITION BY thread_id ORDER BY created_at, post_id) AS rn
  FROM forum_posts)
SELECT p.thread_id, p.course_id, p.thread_title AS title, p.created_at, u.full_name AS created_by, p.post_count
FROM p JOIN users u ON u.user_id = p.thread_created_by
WHERE p.rn = 1
