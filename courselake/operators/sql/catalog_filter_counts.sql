WITH listed AS (
  SELECT c.title, c.course_code, c.level, c.status, g.category_name
  FROM courses c JOIN users u ON u.user_id = c.instructor_id LEFT JOIN categories g ON g.category_id = c.category_id),
inputs AS (
  SELECT q, level, category, status
  FROM (SELECT unnest(['', ' data ']) AS q), (SELECT unnest(['', 'Beginner', 'Intermediate', 'Advanced']) AS level),
       (SELECT '' AS category UNION SELECT category_name FROM listed WHERE category_name IS NOT NULL),
       (SELECT unnest(['', 'Published', 'Draft', 'Archived']) AS status))
SELECT i.q, i.level, i.category, i.status, count(l.title) AS courses
FROM inputs i LEFT JOIN listed l
  ON (contains(lower(l.title), lower(trim(i.q))) OR contains(lower(l.course_code), lower(trim(i.q))))
 AND (i.level = '' OR lower(rtrim(l.level)) = lower(i.level))
 AND (trim(i.category) = '' OR lower(rtrim(l.category_name)) = lower(trim(i.category)))
 AND (i.status = '' OR lower(rtrim(l.status)) = lower(i.status))
GROUP BY ALL
