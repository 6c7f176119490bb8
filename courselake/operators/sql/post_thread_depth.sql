WITH RECURSIVE walk(post_id, cur, depth, path) AS (
  SELECT post_id, post_id, 0, [post_id] FROM forum_posts
  UNION ALL
  SELECT w.post_id, p.parent_post_id, w.depth + 1, list_append(w.path, p.parent_post_id)
  FROM walk w JOIN forum_posts p ON p.post_id = w.cur
  WHERE p.parent_post_id IS NOT NULL AND NOT list_contains(w.path, p.parent_post_id)),
last AS (SELECT post_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY post_id),
resolved AS (
  SELECT l.post_id, l.cur, l.depth, (c.post_id IS NOT NULL AND c.parent_post_id IS NULL) AS ok
  FROM last l LEFT JOIN forum_posts c ON c.post_id = l.cur)
SELECT p.post_id, p.thread_id, CASE WHEN j.ok THEN j.cur END AS root_post_id,
       CASE WHEN j.ok THEN CAST(j.depth AS INTEGER) END AS depth, NOT j.ok AS broken
FROM forum_posts p JOIN resolved j ON j.post_id = p.post_id
