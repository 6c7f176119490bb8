WITH th AS (
  SELECT thread_id, course_id, post_id AS first_post FROM forum_posts
  QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY created_at, post_id) = 1),
own AS (
  SELECT p.post_id, p.thread_id, p.post_id = th.first_post AS is_first,
         CASE WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = th.course_id) THEN 'unknown_course'
              WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id) THEN 'unknown_user'
              WHEN p.parent_post_id IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM forum_posts q WHERE q.post_id = p.parent_post_id AND q.thread_id = p.thread_id)
                THEN 'bad_parent' END AS reason
  FROM forum_posts p JOIN th ON th.thread_id = p.thread_id),
refused AS (SELECT thread_id FROM own WHERE is_first AND reason IS NOT NULL)
SELECT post_id, thread_id,
       COALESCE(reason, CASE WHEN thread_id IN (SELECT thread_id FROM refused) THEN 'thread_refused' END, 'accepted')
         AS outcome
FROM own
