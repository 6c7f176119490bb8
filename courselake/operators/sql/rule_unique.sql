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
