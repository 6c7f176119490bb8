SELECT lower(rtrim(role)) AS role, count(*) AS total
FROM users
GROUP BY 1
