SELECT submission_id, assignment_id, student_id, attempt AS stored_attempt,
       CAST(row_number() OVER (PARTITION BY assignment_id, student_id ORDER BY submitted_at, submission_id) AS INTEGER)
         AS expected_attempt,
       attempt <> CAST(row_number() OVER (PARTITION BY assignment_id, student_id ORDER BY submitted_at, submission_id)
                       AS INTEGER) AS mismatch
FROM submissions
