WITH d AS (
  SELECT s.submission_id, s.status,
         s.is_late OR (s.submitted_at > a.deadline) AS derived_is_late,
         CASE WHEN s.submitted_at > a.deadline AND lower(rtrim(a.late_policy)) = 'rejectlate' THEN 'Rejected'
              WHEN lower(rtrim(s.status)) = 'rejected' THEN 'Rejected'
              WHEN EXISTS (SELECT 1 FROM grades g WHERE g.submission_id = s.submission_id) THEN 'Graded'
              ELSE 'Submitted' END AS derived_status
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id)
SELECT submission_id, derived_is_late, derived_status, lower(rtrim(derived_status)) <> lower(rtrim(status)) AS status_differs
FROM d
