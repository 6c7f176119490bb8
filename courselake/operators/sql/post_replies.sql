SELECT p.post_id, p.thread_id, p.content, p.parent_post_id, p.created_at, u.full_name AS author,
       u.role AS author_role, pu.full_name AS parent_author
FROM forum_posts p
JOIN users u ON u.user_id = p.user_id
LEFT JOIN forum_posts pp ON pp.post_id = p.parent_post_id
LEFT JOIN users pu ON pu.user_id = pp.user_id
