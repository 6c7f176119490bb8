WITH q AS (SELECT assignment_id, unnest(questions) AS q FROM assignments),
qs AS (SELECT q.question_id AS question_id, assignment_id, q.points AS points FROM q),
correct AS (SELECT o.option_id FROM (SELECT unnest(q.options) AS o FROM q) WHERE o.is_correct),
tot AS (SELECT assignment_id, sum(points) AS total FROM qs GROUP BY 1),
subs AS (
  SELECT s.submission_id, s.assignment_id, a.max_score
  FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
  WHERE lower(rtrim(a.atype)) IN ('quiz', 'exam')),
ans AS (SELECT submission_id, unnest(answers) AS an FROM submissions),
earn AS (
  SELECT ans.submission_id, sum(qs.points) AS earned
  FROM ans JOIN qs ON qs.question_id = ans.an.question_id
  WHERE ans.an.selected_option_id IN (SELECT option_id FROM correct)
  GROUP BY 1),
j AS (
  SELECT subs.submission_id, subs.assignment_id, CAST(subs.max_score * 100 AS BIGINT) AS mc,
         CAST(COALESCE(earn.earned, 0) * 100 AS BIGINT) AS ec, CAST(COALESCE(tot.total, 0) * 100 AS BIGINT) AS tc
  FROM subs LEFT JOIN tot ON tot.assignment_id = subs.assignment_id
  LEFT JOIN earn ON earn.submission_id = subs.submission_id)
SELECT submission_id, assignment_id,
       CAST(CAST(ec AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS earned,
       CAST(CAST(tc AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS total,
       CASE WHEN tc = 0 THEN CAST(0 AS DECIMAL(5, 2))
            ELSE CAST(CAST(sign(mc * ec) * ((2 * abs(CAST(mc AS HUGEINT) * ec) + tc) // (2 * tc))
                           AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2)) END AS score
FROM j
