SELECT
  (SELECT count(*) FROM users WHERE lower(rtrim(role)) = 'student') AS students,
  (SELECT count(*) FROM users WHERE lower(rtrim(role)) = 'instructor') AS instructors,
  (SELECT count(*) FROM users WHERE lower(rtrim(role)) = 'admin') AS admins,
  (SELECT count(*) FROM courses) AS courses,
  (SELECT count(*) FROM courses WHERE lower(rtrim(status)) = 'published') AS published,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM enrollments)) AS enrollments,
  (SELECT count(*) FROM submissions) AS submissions,
  (SELECT count(*) FROM certificates) AS certificates
