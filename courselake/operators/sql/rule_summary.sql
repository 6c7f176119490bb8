-- every rule id of the integrity checks: 21 checks, 10 unique keys, 21 foreign keys, 26 text sizes,
-- and the 8 cross-table rules
WITH ids(rule_id) AS (VALUES
  ('CK_Users_Username_Length'), ('CK_Users_Role'), ('CK_Users_Status'), ('CK_Users_Email'),
  ('CK_Courses_Level'), ('CK_Courses_Status'), ('CK_Courses_Price'), ('CK_Materials_Type'),
  ('CK_Enroll_Status'), ('CK_Enroll_Progress'), ('CK_Assign_Type'), ('CK_Assign_Late'),
  ('CK_Assign_Max'), ('CK_Assign_Penalty'), ('CK_Q_Points'), ('CK_Sub_Status'),
  ('CK_Grade_Score'), ('CK_Rec_Status'), ('CK_Rec_Score'), ('CK_Cert_Pass'),
  ('CK_Cert_Range'), ('UQ_Users_Username'), ('UQ_Users_Email'), ('UQ_Categories_Name'),
  ('UQ_Courses_Code'), ('UQ_Modules_Order'), ('UQ_Enroll'), ('UQ_Sub'),
  ('UQ_Ans'), ('UQ_Grade'), ('UQ_Cert'), ('courses.instructor_id'),
  ('courses.category_id'), ('modules.course_id'), ('assignments.course_id'), ('enrollments.course_id'),
  ('forum_posts.course_id'), ('recommendations.course_id'), ('certificates.course_id'), ('enrollments.student_id'),
  ('submissions.student_id'), ('grades.graded_by'), ('forum_posts.user_id'), ('forum_posts.thread_created_by'),
  ('recommendations.student_id'), ('certificates.student_id'), ('interaction_logs.user_id'), ('submissions.assignment_id'),
  ('grades.submission_id'), ('answers.question_id'), ('answers.selected_option_id'), ('forum_posts.parent_post_id'),
  ('users.username'), ('users.email'), ('users.full_name'), ('users.role'),
  ('users.status'), ('categories.category_name'), ('categories.description'), ('courses.course_code'),
  ('courses.title'), ('courses.level'), ('courses.status'), ('modules.title'),
  ('modules.description'), ('materials.title'), ('materials.content_url'), ('assignments.title'),
  ('assignments.atype'), ('assignments.late_policy'), ('options.option_text'), ('submissions.content_url'),
  ('submissions.status'), ('forum_posts.thread_title'), ('recommendations.reason'), ('recommendations.status'),
  ('interaction_logs.action_type'), ('interaction_logs.entity_type'), ('rule_course_owner'), ('rule_enroll_student'),
  ('rule_enroll_published'), ('rule_submit_enrolled'), ('published_without_module'), ('rule_grader_role'),
  ('rule_score_max'), ('rule_answer_option')),
hits AS (
SELECT rule_id FROM (
WITH mat AS (SELECT unnest(materials) AS m FROM modules),
q AS (SELECT unnest(questions) AS q FROM assignments),
e AS (SELECT DISTINCT * FROM enrollments),
g AS (SELECT DISTINCT * FROM grades),
hits AS (
  SELECT 'CK_Users_Username_Length' AS rule_id, 'users' AS entity, user_id AS row_id FROM users WHERE length(rtrim(username)) < 3
  UNION ALL SELECT 'CK_Users_Role', 'users', user_id FROM users WHERE lower(rtrim(role)) NOT IN ('student', 'instructor', 'admin')
  UNION ALL SELECT 'CK_Users_Status', 'users', user_id FROM users WHERE lower(rtrim(status)) NOT IN ('active', 'inactive', 'banned')
  UNION ALL SELECT 'CK_Users_Email', 'users', user_id FROM users WHERE NOT (email LIKE '%_@_%._%')
  UNION ALL SELECT 'CK_Courses_Level', 'courses', course_id FROM courses WHERE lower(rtrim(level)) NOT IN ('beginner', 'intermediate', 'advanced')
  UNION ALL SELECT 'CK_Courses_Status', 'courses', course_id FROM courses WHERE lower(rtrim(status)) NOT IN ('draft', 'published', 'archived')
  UNION ALL SELECT 'CK_Courses_Price', 'courses', course_id FROM courses WHERE price < 0
  UNION ALL SELECT 'CK_Materials_Type', 'materials', m.material_id FROM mat WHERE lower(rtrim(m.material_type)) NOT IN ('document', 'video', 'link', 'slide')
  UNION ALL SELECT 'CK_Enroll_Status', 'enrollments', enrollment_id FROM e WHERE lower(rtrim(status)) NOT IN ('active', 'completed', 'dropped')
  UNION ALL SELECT 'CK_Enroll_Progress', 'enrollments', enrollment_id FROM e WHERE progress_percent < 0 OR progress_percent > 100
  UNION ALL SELECT 'CK_Assign_Type', 'assignments', assignment_id FROM assignments WHERE lower(rtrim(atype)) NOT IN ('assignment', 'quiz', 'exam')
  UNION ALL SELECT 'CK_Assign_Late', 'assignments', assignment_id FROM assignments WHERE lower(rtrim(late_policy)) NOT IN ('acceptlate', 'rejectlate', 'penalty')
  UNION ALL SELECT 'CK_Assign_Max', 'assignments', assignment_id FROM assignments WHERE max_score <= 0
  UNION ALL SELECT 'CK_Assign_Penalty', 'assignments', assignment_id FROM assignments WHERE penalty_pct < 0 OR penalty_pct > 100
  UNION ALL SELECT 'CK_Q_Points', 'questions', q.question_id FROM q WHERE q.points <= 0
  UNION ALL SELECT 'CK_Sub_Status', 'submissions', submission_id FROM submissions WHERE lower(rtrim(status)) NOT IN ('submitted', 'graded', 'rejected')
  UNION ALL SELECT 'CK_Grade_Score', 'grades', grade_id FROM g WHERE score < 0
  UNION ALL SELECT 'CK_Rec_Status', 'recommendations', recommendation_id FROM recommendations WHERE lower(rtrim(status)) NOT IN ('shown', 'clicked', 'enrolled', 'ignored')
  UNION ALL SELECT 'CK_Rec_Score', 'recommendations', recommendation_id FROM recommendations WHERE score < 0 OR score > 1
  UNION ALL SELECT 'CK_Cert_Pass', 'certificates', certificate_id FROM certificates WHERE final_score < 80
  UNION ALL SELECT 'CK_Cert_Range', 'certificates', certificate_id FROM certificates WHERE final_score < 0 OR final_score > 100)
SELECT DISTINCT rule_id, entity, row_id FROM hits
)
UNION ALL
SELECT rule_id FROM (
WITH e AS (SELECT DISTINCT * FROM enrollments),
g AS (SELECT DISTINCT * FROM grades),
ans AS (SELECT submission_id, unnest(answers) AS a FROM submissions),
keyed AS (
  SELECT 'UQ_Users_Username' AS rule_id, 'users' AS entity, user_id AS row_id, [lower(rtrim(username))] AS k FROM users
  UNION ALL SELECT 'UQ_Users_Email', 'users', user_id, [lower(rtrim(email))] FROM users
  UNION ALL SELECT 'UQ_Categories_Name', 'categories', category_id, [lower(rtrim(category_name))] FROM categories
  UNION ALL SELECT 'UQ_Courses_Code', 'courses', course_id, [lower(rtrim(course_code))] FROM courses
  UNION ALL SELECT 'UQ_Modules_Order', 'modules', module_id, [CAST(course_id AS VARCHAR), CAST(order_index AS VARCHAR)] FROM modules
  UNION ALL SELECT 'UQ_Enroll', 'enrollments', enrollment_id, [CAST(student_id AS VARCHAR), CAST(course_id AS VARCHAR)] FROM e
  UNION ALL SELECT 'UQ_Sub', 'submissions', submission_id,
                   [CAST(assignment_id AS VARCHAR), CAST(student_id AS VARCHAR), CAST(attempt AS VARCHAR)] FROM submissions
  UNION ALL SELECT 'UQ_Ans', 'student_answers', a.answer_id, [CAST(submission_id AS VARCHAR), CAST(a.question_id AS VARCHAR)] FROM ans
  UNION ALL SELECT 'UQ_Grade', 'grades', grade_id, [CAST(submission_id AS VARCHAR)] FROM g
  UNION ALL SELECT 'UQ_Cert', 'certificates', certificate_id, [CAST(student_id AS VARCHAR), CAST(course_id AS VARCHAR)]
            FROM certificates)
SELECT rule_id, entity, row_id, count(*) OVER (PARTITION BY rule_id, k) AS group_size
FROM keyed
QUALIFY group_size > 1
)
UNION ALL
SELECT rule_id FROM (
WITH e AS (SELECT DISTINCT * FROM enrollments),
g AS (SELECT DISTINCT * FROM grades),
l AS (SELECT DISTINCT * FROM interaction_logs),
q AS (SELECT unnest(questions) AS q FROM assignments),
qid AS (SELECT q.question_id AS id FROM q),
oid AS (SELECT o.option_id AS id FROM (SELECT unnest(q.options) AS o FROM q)),
ans AS (SELECT a.answer_id, a.question_id, a.selected_option_id
        FROM (SELECT unnest(answers) AS a FROM submissions)),
hits AS (
  SELECT 'courses.instructor_id' AS rule_id, 'courses' AS entity, course_id AS row_id, instructor_id AS missing_value
    FROM courses WHERE instructor_id IS NOT NULL AND instructor_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'courses.category_id', 'courses', course_id, category_id
    FROM courses WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'modules.course_id', 'modules', module_id, course_id
    FROM modules WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'assignments.course_id', 'assignments', assignment_id, course_id
    FROM assignments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'enrollments.course_id', 'enrollments', enrollment_id, course_id
    FROM e WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'forum_posts.course_id', 'forum_posts', post_id, course_id
    FROM forum_posts WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'recommendations.course_id', 'recommendations', recommendation_id, course_id
    FROM recommendations WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'certificates.course_id', 'certificates', certificate_id, course_id
    FROM certificates WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses)
  UNION ALL SELECT 'enrollments.student_id', 'enrollments', enrollment_id, student_id
    FROM e WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'submissions.student_id', 'submissions', submission_id, student_id
    FROM submissions WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'grades.graded_by', 'grades', grade_id, graded_by
    FROM g WHERE graded_by IS NOT NULL AND graded_by NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'forum_posts.user_id', 'forum_posts', post_id, user_id
    FROM forum_posts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'forum_posts.thread_created_by', 'forum_posts', post_id, thread_created_by
    FROM forum_posts WHERE thread_created_by IS NOT NULL AND thread_created_by NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'recommendations.student_id', 'recommendations', recommendation_id, student_id
    FROM recommendations WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'certificates.student_id', 'certificates', certificate_id, student_id
    FROM certificates WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'interaction_logs.user_id', 'interaction_logs', log_id, user_id
    FROM l WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
  UNION ALL SELECT 'submissions.assignment_id', 'submissions', submission_id, assignment_id
    FROM submissions WHERE assignment_id IS NOT NULL AND assignment_id NOT IN (SELECT assignment_id FROM assignments)
  UNION ALL SELECT 'grades.submission_id', 'grades', grade_id, submission_id
    FROM g WHERE submission_id IS NOT NULL AND submission_id NOT IN (SELECT submission_id FROM submissions)
  UNION ALL SELECT 'answers.question_id', 'student_answers', answer_id, question_id
    FROM ans WHERE question_id IS NOT NULL AND question_id NOT IN (SELECT id FROM qid)
  UNION ALL SELECT 'answers.selected_option_id', 'student_answers', answer_id, selected_option_id
    FROM ans WHERE selected_option_id IS NOT NULL AND selected_option_id NOT IN (SELECT id FROM oid)
  UNION ALL SELECT 'forum_posts.parent_post_id', 'forum_posts', post_id, parent_post_id
    FROM forum_posts WHERE parent_post_id IS NOT NULL AND parent_post_id NOT IN (SELECT post_id FROM forum_posts))
SELECT DISTINCT rule_id, entity, row_id, missing_value FROM hits
)
UNION ALL
SELECT rule_id FROM (
WITH mat AS (SELECT m.* FROM (SELECT unnest(materials) AS m FROM modules)),
opt AS (SELECT o.* FROM (SELECT unnest(q.options) AS o FROM (SELECT unnest(questions) AS q FROM assignments))),
l AS (SELECT DISTINCT * FROM interaction_logs),
hits AS (
  SELECT 'users.username' AS rule_id, 'users' AS entity, user_id AS row_id, CAST(length(username) AS INTEGER) AS length FROM users WHERE length(username) > 50
  UNION ALL SELECT 'users.email' AS rule_id, 'users' AS entity, user_id AS row_id, CAST(length(email) AS INTEGER) AS length FROM users WHERE length(email) > 150
  UNION ALL SELECT 'users.full_name' AS rule_id, 'users' AS entity, user_id AS row_id, CAST(length(full_name) AS INTEGER) AS length FROM users WHERE length(full_name) > 150
  UNION ALL SELECT 'users.role' AS rule_id, 'users' AS entity, user_id AS row_id, CAST(length(role) AS INTEGER) AS length FROM users WHERE length(role) > 20
  UNION ALL SELECT 'users.status' AS rule_id, 'users' AS entity, user_id AS row_id, CAST(length(status) AS INTEGER) AS length FROM users WHERE length(status) > 20
  UNION ALL SELECT 'categories.category_name' AS rule_id, 'categories' AS entity, category_id AS row_id, CAST(length(category_name) AS INTEGER) AS length FROM categories WHERE length(category_name) > 100
  UNION ALL SELECT 'categories.description' AS rule_id, 'categories' AS entity, category_id AS row_id, CAST(length(description) AS INTEGER) AS length FROM categories WHERE length(description) > 500
  UNION ALL SELECT 'courses.course_code' AS rule_id, 'courses' AS entity, course_id AS row_id, CAST(length(course_code) AS INTEGER) AS length FROM courses WHERE length(course_code) > 20
  UNION ALL SELECT 'courses.title' AS rule_id, 'courses' AS entity, course_id AS row_id, CAST(length(title) AS INTEGER) AS length FROM courses WHERE length(title) > 200
  UNION ALL SELECT 'courses.level' AS rule_id, 'courses' AS entity, course_id AS row_id, CAST(length(level) AS INTEGER) AS length FROM courses WHERE length(level) > 20
  UNION ALL SELECT 'courses.status' AS rule_id, 'courses' AS entity, course_id AS row_id, CAST(length(status) AS INTEGER) AS length FROM courses WHERE length(status) > 20
  UNION ALL SELECT 'modules.title' AS rule_id, 'modules' AS entity, module_id AS row_id, CAST(length(title) AS INTEGER) AS length FROM modules WHERE length(title) > 200
  UNION ALL SELECT 'modules.description' AS rule_id, 'modules' AS entity, module_id AS row_id, CAST(length(description) AS INTEGER) AS length FROM modules WHERE length(description) > 500
  UNION ALL SELECT 'materials.title' AS rule_id, 'materials' AS entity, material_id AS row_id, CAST(length(title) AS INTEGER) AS length FROM mat WHERE length(title) > 200
  UNION ALL SELECT 'materials.content_url' AS rule_id, 'materials' AS entity, material_id AS row_id, CAST(length(content_url) AS INTEGER) AS length FROM mat WHERE length(content_url) > 500
  UNION ALL SELECT 'assignments.title' AS rule_id, 'assignments' AS entity, assignment_id AS row_id, CAST(length(title) AS INTEGER) AS length FROM assignments WHERE length(title) > 200
  UNION ALL SELECT 'assignments.atype' AS rule_id, 'assignments' AS entity, assignment_id AS row_id, CAST(length(atype) AS INTEGER) AS length FROM assignments WHERE length(atype) > 20
  UNION ALL SELECT 'assignments.late_policy' AS rule_id, 'assignments' AS entity, assignment_id AS row_id, CAST(length(late_policy) AS INTEGER) AS length FROM assignments WHERE length(late_policy) > 20
  UNION ALL SELECT 'options.option_text' AS rule_id, 'question_options' AS entity, option_id AS row_id, CAST(length(option_text) AS INTEGER) AS length FROM opt WHERE length(option_text) > 500
  UNION ALL SELECT 'submissions.content_url' AS rule_id, 'submissions' AS entity, submission_id AS row_id, CAST(length(content_url) AS INTEGER) AS length FROM submissions WHERE length(content_url) > 500
  UNION ALL SELECT 'submissions.status' AS rule_id, 'submissions' AS entity, submission_id AS row_id, CAST(length(status) AS INTEGER) AS length FROM submissions WHERE length(status) > 20
  UNION ALL SELECT 'forum_posts.thread_title' AS rule_id, 'forum_posts' AS entity, post_id AS row_id, CAST(length(thread_title) AS INTEGER) AS length FROM forum_posts WHERE length(thread_title) > 200
  UNION ALL SELECT 'recommendations.reason' AS rule_id, 'recommendations' AS entity, recommendation_id AS row_id, CAST(length(reason) AS INTEGER) AS length FROM recommendations WHERE length(reason) > 300
  UNION ALL SELECT 'recommendations.status' AS rule_id, 'recommendations' AS entity, recommendation_id AS row_id, CAST(length(status) AS INTEGER) AS length FROM recommendations WHERE length(status) > 20
  UNION ALL SELECT 'interaction_logs.action_type' AS rule_id, 'interaction_logs' AS entity, log_id AS row_id, CAST(length(action_type) AS INTEGER) AS length FROM l WHERE length(action_type) > 50
  UNION ALL SELECT 'interaction_logs.entity_type' AS rule_id, 'interaction_logs' AS entity, log_id AS row_id, CAST(length(entity_type) AS INTEGER) AS length FROM l WHERE length(entity_type) > 50)
SELECT DISTINCT rule_id, entity, row_id, length FROM hits
)
UNION ALL
SELECT 'rule_course_owner' AS rule_id FROM (
SELECT c.course_id, c.instructor_id, u.role
FROM courses c JOIN users u ON u.user_id = c.instructor_id
WHERE lower(rtrim(u.role)) <> 'instructor'
)
UNION ALL
SELECT 'rule_enroll_student' AS rule_id FROM (
SELECT DISTINCT e.enrollment_id, e.student_id, e.course_id, u.role
FROM enrollments e JOIN users u ON u.user_id = e.student_id
WHERE lower(rtrim(u.role)) <> 'student'
)
UNION ALL
SELECT 'rule_enroll_published' AS rule_id FROM (
SELECT DISTINCT e.enrollment_id, e.student_id, e.course_id, c.status AS course_status
FROM enrollments e JOIN courses c ON c.course_id = e.course_id
WHERE lower(rtrim(c.status)) <> 'published'
)
UNION ALL
SELECT 'rule_submit_enrolled' AS rule_id FROM (
SELECT s.submission_id, s.assignment_id, s.student_id, a.course_id
FROM submissions s JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE NOT EXISTS (
  SELECT 1 FROM enrollments e
  WHERE e.student_id = s.student_id AND e.course_id = a.course_id AND lower(rtrim(e.status)) IN ('active', 'completed'))
)
UNION ALL
SELECT 'published_without_module' AS rule_id FROM (
SELECT c.course_id, c.course_code, c.title
FROM courses c
WHERE lower(rtrim(c.status)) = 'published'
  AND NOT EXISTS (SELECT 1 FROM modules m WHERE m.course_id = c.course_id)
)
UNION ALL
SELECT 'rule_grader_role' AS rule_id FROM (
SELECT DISTINCT g.grade_id, g.submission_id, g.graded_by, u.role
FROM grades g JOIN users u ON u.user_id = g.graded_by
WHERE lower(rtrim(u.role)) NOT IN ('instructor', 'admin')
)
UNION ALL
SELECT 'rule_score_max' AS rule_id FROM (
SELECT DISTINCT g.grade_id, g.submission_id, s.assignment_id, g.score, a.max_score
FROM grades g
JOIN submissions s ON s.submission_id = g.submission_id
JOIN assignments a ON a.assignment_id = s.assignment_id
WHERE g.score > a.max_score
)
UNION ALL
SELECT 'rule_answer_option' AS rule_id FROM (
WITH q AS (SELECT unnest(questions) AS q FROM assignments),
opt AS (SELECT o.option_id, question_id FROM (SELECT q.question_id AS question_id, unnest(q.options) AS o FROM q)),
ans AS (SELECT submission_id, a.answer_id, a.question_id, a.selected_option_id
        FROM (SELECT submission_id, unnest(answers) AS a FROM submissions))
SELECT ans.answer_id, ans.submission_id, ans.question_id, ans.selected_option_id, opt.question_id AS option_question_id
FROM ans JOIN opt ON opt.option_id = ans.selected_option_id
WHERE opt.question_id <> ans.question_id
))
SELECT ids.rule_id, count(hits.rule_id) AS violations
FROM ids LEFT JOIN hits ON hits.rule_id = ids.rule_id
GROUP BY ids.rule_id
