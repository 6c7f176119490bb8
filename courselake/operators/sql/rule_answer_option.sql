WITH q AS (SELECT unnest(questions) AS q FROM assignments),
opt AS (SELECT o.option_id, question_id FROM (SELECT q.question_id AS question_id, unnest(q.options) AS o FROM q)),
ans AS (SELECT submission_id, a.answer_id, a.question_id, a.selected_option_id
        FROM (SELECT submission_id, unnest(answers) AS a FROM submissions))
SELECT ans.answer_id, ans.submission_id, ans.question_id, ans.selected_option_id, opt.question_id AS option_question_id
FROM ans JOIN opt ON opt.option_id = ans.selected_option_id
WHERE opt.question_id <> ans.question_id
