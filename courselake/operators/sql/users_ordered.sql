SELECT user_id, full_name, role, username, email,
       CAST(row_number() OVER (ORDER BY CASE lower(rtrim(role)) WHEN 'student' THEN 1 WHEN 'instructor' THEN 2
                                                               WHEN 'admin' THEN 3 ELSE 4 END,
                                        full_name, user_id) AS INTEGER) AS position
FROM users
