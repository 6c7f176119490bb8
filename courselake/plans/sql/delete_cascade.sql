-- Obsolete users, assignments, submissions and threads: whether each can go, and with how many rows.
WITH archived AS (SELECT course_id FROM courses WHERE lower(rtrim(status, ' ')) = 'archived'),
questions AS (SELECT assignment_id, unnest(questions) AS q FROM assignments),
options AS (SELECT assignment_id, q.question_id AS question_id, unnest(q.options) AS o FROM questions),
answers AS (SELECT submission_id, unnest(answers) AS a FROM submissions),
named_users AS (
    SELECT instructor_id AS user_id FROM courses UNION SELECT student_id FROM enrollments UNION SELECT student_id FROM submissions
    UNION SELECT graded_by FROM grades UNION SELECT user_id FROM forum_posts UNION SELECT thread_created_by FROM forum_posts
    UNION SELECT student_id FROM recommendations UNION SELECT student_id FROM certificates UNION SELECT user_id FROM interaction_logs),
named_assignments AS (
    SELECT assignment_id FROM submissions
    UNION SELECT q.assignment_id FROM questions q JOIN answers a ON a.a.question_id = q.q.question_id
    UNION SELECT o.assignment_id FROM options o JOIN answers a ON a.a.selected_option_id = o.o.option_id),
named_threads AS (
    SELECT p.thread_id FROM forum_posts p JOIN forum_posts r ON r.parent_post_id = p.post_id AND r.thread_id <> p.thread_id),
threads AS (SELECT thread_id, arg_min(course_id, (created_at, post_id)) AS course_id, count(*) AS posts FROM forum_posts GROUP BY thread_id),
requests AS (
    SELECT 'users' AS entity, user_id AS row_id, user_id IN (SELECT user_id FROM named_users WHERE user_id IS NOT NULL) AS blocked, 1 AS removed
    FROM users WHERE lower(rtrim(status, ' ')) = 'banned'
    UNION ALL
    SELECT 'assignments', assignment_id, assignment_id IN (SELECT assignment_id FROM named_assignments WHERE assignment_id IS NOT NULL),
           1 + (SELECT count(*) FROM questions q WHERE q.assignment_id = a.assignment_id)
             + (SELECT count(*) FROM options o WHERE o.assignment_id = a.assignment_id)
    FROM assignments a WHERE course_id IN (SELECT course_id FROM archived)
    UNION ALL
    SELECT 'submissions', submission_id, false,
           1 + COALESCE(len(answers), 0) + (SELECT count(DISTINCT grade_id) FROM grades g WHERE g.submission_id = s.submission_id)
    FROM submissions s WHERE lower(rtrim(status, ' ')) = 'rejected'
    UNION ALL
    SELECT 'forum_threads', thread_id, thread_id IN (SELECT thread_id FROM named_threads), 1 + posts
    FROM threads WHERE course_id IN (SELECT course_id FROM archived))
SELECT entity, row_id, CASE WHEN blocked THEN 'blocked' ELSE 'deleted' END AS outcome,
       CAST(CASE WHEN blocked THEN 0 ELSE removed END AS BIGINT) AS removed
FROM requests
