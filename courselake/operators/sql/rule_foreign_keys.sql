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
