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
