SELECT a.title, a.atype, a.deadline, count(s.submission_id) AS total_submissions,
       count(s.submission_id) FILTER (WHERE NOT s.is_late) AS on_time,
       count(s.submission_id) FILTER (WHERE s.is_late) AS late
FROM assignments a LEFT JOIN submissions s ON s.assignment_id = a.assignment_id
GROUP BY a.title, a.atype, a.deadline
