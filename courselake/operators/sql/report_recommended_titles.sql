SELECT c.title, count(*) AS times,
       count(*) FILTER (WHERE lower(rtrim(r.status)) = 'enrolled') AS conversions
FROM recommendations r JOIN courses c ON c.course_id = r.course_id
GROUP BY c.title
