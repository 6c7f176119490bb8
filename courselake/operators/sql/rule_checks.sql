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
