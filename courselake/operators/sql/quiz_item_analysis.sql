WITH q AS (SELECT assignment_id, unnest(questions) AS q FROM assignments),
correct AS (SELECT o.option_id FROM (SELECT unnest(q.options) AS o FROM q) WHERE o.is_correct),
ans AS (SELECT submission_id, unnest(answers) AS an FROM submissions),
marked AS (
  SELECT submission_id, an.question_id AS question_id, an.selected_option_id AS chosen,
         CASE WHEN an.selected_option_id IN (SELECT option_id FROM correct) THEN 1 ELSE 0 END AS x
  FROM ans WHERE an.question_id IN (SELECT q.question_id FROM q)),
scored AS (
  SELECT m.*, s.total - m.x AS y
  FROM marked m JOIN (SELECT submission_id, sum(x) AS total FROM marked GROUP BY 1) s USING (submission_id)),
stats AS (
  SELECT question_id, count(*) AS answers, count(*) - count(chosen) AS blanks, sum(x) AS correct,
         CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS discrimination
  FROM scored GROUP BY 1)
SELECT q.question_id, assignment_id, COALESCE(answers, 0) AS answers, COALESCE(blanks, 0) AS blanks,
       COALESCE(correct, 0) AS correct, CAST(correct AS DOUBLE) / answers AS difficulty, discrimination
FROM q LEFT JOIN stats ON stats.question_id = q.question_id
