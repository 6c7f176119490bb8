"""The platform's analytical reports.

Each report aggregates its fact table per key first and joins dimensions to
the small aggregate afterwards, so no join multiplies fact rows. The
instructor report keeps the platform's historical value, an average of
grades weighted by the enrollment count of each grade's course, computed
from per-course partial sums instead of the row explosion that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import (conform, count_if, is_value, mean_half_away, pct_half_up,
                                        whole_seconds_between)
from courselake.operators.progress import progress_frame
from courselake.sources.raw import as_tables


def _names(t, id_col: str, name_col: str) -> DataFrame:
    return t.users.select(F.col("user_id").alias(id_col), F.col("full_name").alias(name_col))


def report_student_performance(src, data_dir=None) -> DataFrame:
    """Per (student, course, enrollment status): assignments, grades, average score, progress."""
    t = as_tables(src, data_dir)
    groups = (t.enrollments_all.select("student_id", "course_id", F.col("status").alias("enroll_status")).distinct()
              .join(_names(t, "student_id", "student_name"), "student_id")
              .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id"))
    pairs = groups.select("student_id", "course_id").distinct()
    graded = (t.once("grades", "grade_id", "submission_id", "score")
              .join(t.submissions.select("submission_id", "assignment_id", "student_id"), "submission_id")
              .join(t.assignments.select("assignment_id", "course_id"), "assignment_id")
              .groupBy("student_id", "course_id")
              .agg(F.count(F.lit(1)).alias("graded_count"), F.sum("score").alias("score_sum")))
    progress = progress_frame(t, pairs).select("student_id", "course_id", "total_assignments", "progress_pct")
    out = (groups.join(progress, ["student_id", "course_id"], "left")
           .join(graded, ["student_id", "course_id"], "left")
           .withColumn("graded_count", F.coalesce("graded_count", F.lit(0)))
           .withColumn("avg_score", mean_half_away("score_sum", "graded_count")))
    return conform(out, "student_id bigint, student_name string, course_id bigint, course_title string, "
                        "enroll_status string, total_assignments bigint, graded_count bigint, "
                        "avg_score decimal(5,2), progress_pct decimal(5,2)")


def _enrollment_status_counts(t) -> DataFrame:
    return (t.once("enrollments", "enrollment_id", "course_id", "status").groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("total_enrollments"),
                 count_if(is_value("status", "Completed")).alias("completed"),
                 count_if(is_value("status", "Dropped")).alias("dropped")))


def report_course_completion(src, data_dir=None) -> DataFrame:
    """Per course with an existing instructor: enrollments, completions, drops, completion rate."""
    t = as_tables(src, data_dir)
    out = (t.courses.select("course_id", "course_code", "title", "instructor_id")
           .join(_names(t, "instructor_id", "instructor"), "instructor_id")
           .join(_enrollment_status_counts(t), "course_id", "left")
           .fillna(0, ["total_enrollments", "completed", "dropped"])
           .withColumn("completion_rate_pct", pct_half_up("completed", "total_enrollments")))
    return conform(out, "course_id bigint, course_code string, title string, instructor string, "
                        "total_enrollments bigint, completed bigint, dropped bigint, "
                        "completion_rate_pct decimal(5,2)")


def report_instructor_activity(src, data_dir=None) -> DataFrame:
    """Per instructor: courses, assignments, distinct students, enrollment-weighted average score."""
    t = as_tables(src, data_dir)
    instructors = t.users.filter(is_value("role", "Instructor")).select(
        F.col("user_id").alias("instructor_id"), F.col("full_name").alias("instructor"))
    courses = t.courses.select("course_id", "instructor_id")
    assignments = t.assignments.select("assignment_id", "course_id")
    per_course_assign = assignments.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_assign"))
    enroll_rows = (t.once("enrollments", "enrollment_id", "course_id").groupBy("course_id")
                   .agg(F.count(F.lit(1)).alias("n_enroll")))
    grade_sums = (t.once("grades", "grade_id", "submission_id", "score")
                  .join(t.submissions.select("submission_id", "assignment_id"), "submission_id")
                  .join(assignments, "assignment_id")
                  .groupBy("course_id").agg(F.sum("score").alias("g_sum"), F.count(F.lit(1)).alias("g_cnt")))
    weight = F.greatest(F.coalesce("n_enroll", F.lit(0)), F.lit(1))
    per_course = (courses.join(per_course_assign, "course_id", "left").join(enroll_rows, "course_id", "left")
                  .join(grade_sums, "course_id", "left")
                  .groupBy("instructor_id")
                  .agg(F.count(F.lit(1)).alias("courses_owned"),
                       F.coalesce(F.sum("n_assign"), F.lit(0)).alias("assignments_created"),
                       F.sum(F.col("g_sum") * weight).alias("w_sum"),
                       F.coalesce(F.sum(F.col("g_cnt").cast("decimal(19,0)") * weight), F.lit(0)).alias("w_cnt")))
    students = (t.enrollments_all.select("course_id", "student_id").join(courses, "course_id")
                .groupBy("instructor_id").agg(F.countDistinct("student_id").alias("students_taught")))
    out = (instructors.join(per_course, "instructor_id", "left").join(students, "instructor_id", "left")
           .fillna(0, ["courses_owned", "assignments_created", "students_taught", "w_cnt"])
           .withColumn("avg_student_score", mean_half_away("w_sum", "w_cnt")))
    return conform(out, "instructor_id bigint, instructor string, courses_owned bigint, assignments_created bigint, "
                        "students_taught bigint, avg_student_score decimal(5,2)")


def _submission_counts(t) -> DataFrame:
    return (t.submissions.groupBy("assignment_id")
            .agg(F.count(F.lit(1)).alias("total_submissions"),
                 count_if(~F.col("is_late")).alias("on_time"),
                 count_if(F.col("is_late")).alias("late"),
                 count_if(is_value("status", "Rejected")).alias("rejected")))


def report_assignment_submission(src, data_dir=None) -> DataFrame:
    """Per assignment: submissions on time, late, rejected, on-time rate (stored flags)."""
    t = as_tables(src, data_dir)
    out = (t.assignments.select("assignment_id", "title", "atype", "deadline", "late_policy")
           .join(_submission_counts(t), "assignment_id", "left")
           .fillna(0, ["total_submissions", "on_time", "late", "rejected"])
           .withColumn("on_time_rate_pct", pct_half_up("on_time", "total_submissions")))
    return conform(out, "assignment_id bigint, title string, atype string, deadline timestamp_ntz, "
                        "late_policy string, total_submissions bigint, on_time bigint, late bigint, "
                        "rejected bigint, on_time_rate_pct decimal(5,2)")


def report_usage_daily(src, data_dir=None) -> DataFrame:
    """Per event date: active users, sessions, actions, total and mean duration (null as 0).

    The log is read and de-duplicated once and summed per (date, user,
    session); every column comes from those few rows.
    """
    t = as_tables(src, data_dir)
    visits = (t.once("interaction_logs", "log_id", "created_at", "user_id", "session_id", "duration_sec")
              .groupBy(F.to_date("created_at").alias("event_date"), "user_id", "session_id")
              .agg(F.count(F.lit(1)).alias("actions"),
                   F.sum(F.coalesce(F.col("duration_sec").cast("bigint"), F.lit(0))).alias("duration")))
    out = (visits.groupBy("event_date")
           .agg(F.countDistinct("user_id").alias("active_users"), F.countDistinct("session_id").alias("sessions"),
                F.sum("actions").alias("total_actions"), F.sum("duration").alias("total_duration_sec"))
           .withColumn("avg_action_sec",
                       mean_half_away("total_duration_sec", "total_actions", dtype="decimal(8,2)")))
    return conform(out, "event_date date, active_users bigint, sessions bigint, total_actions bigint, "
                        "total_duration_sec bigint, avg_action_sec decimal(8,2)")


def report_usage_sessions(src, data_dir=None) -> DataFrame:
    """Per (session id, user name): start, end, whole-second length."""
    t = as_tables(src, data_dir)
    # Bounds per (session, user) first: the user join then sees one row per pair, not per action.
    # min and max ignore repeats, so the raw log needs no de-duplication here
    bounds = (t.logs_all.groupBy("session_id", "user_id")
              .agg(F.min("created_at").alias("s"), F.max("created_at").alias("e")))
    out = (bounds.join(_names(t, "user_id", "user_name"), "user_id", "left")
           .groupBy("session_id", "user_name")
           .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"))
           .withColumn("session_length_sec", whole_seconds_between("session_start", "session_end")))
    return conform(out, "session_id string, user_name string, session_start timestamp_ntz, "
                        "session_end timestamp_ntz, session_length_sec bigint")


def report_recommendation_effect(src, data_dir=None) -> DataFrame:
    """Overall recommendation counts by status, click-through and conversion rates."""
    t = as_tables(src, data_dir)
    r = t.recommendations
    out = (r.agg(F.count(F.lit(1)).alias("total_shown"),
                 F.sum(F.when(is_value("status", "Clicked"), 1).otherwise(0)).alias("clicked"),
                 F.sum(F.when(is_value("status", "Enrolled"), 1).otherwise(0)).alias("enrolled"),
                 F.sum(F.when(is_value("status", "Ignored"), 1).otherwise(0)).alias("ignored"))
           .withColumn("click_through_rate_pct", pct_half_up(F.col("clicked") + F.col("enrolled"), "total_shown"))
           .withColumn("conversion_rate_pct", pct_half_up("enrolled", "total_shown")))
    return conform(out, "total_shown bigint, clicked bigint, enrolled bigint, ignored bigint, "
                        "click_through_rate_pct decimal(5,2), conversion_rate_pct decimal(5,2)")


def report_recommended_titles(src, data_dir=None) -> DataFrame:
    """Times recommended and conversions per course title (equal titles merge)."""
    t = as_tables(src, data_dir)
    per_course = (t.recommendations.groupBy("course_id")
                  .agg(F.count(F.lit(1)).alias("times"), count_if(is_value("status", "Enrolled")).alias("conversions")))
    out = (per_course.join(t.courses.select("course_id", "title"), "course_id")
           .groupBy("title").agg(F.sum("times").alias("times"), F.sum("conversions").alias("conversions")))
    return conform(out, "title string, times bigint, conversions bigint")


def completion_by_title(src, data_dir=None) -> DataFrame:
    """Enrollments, completions and rate per (course code, title), without the instructor."""
    t = as_tables(src, data_dir)
    out = (t.courses.select("course_id", "course_code", "title")
           .join(_enrollment_status_counts(t), "course_id", "left")
           .groupBy("course_code", "title")
           .agg(F.coalesce(F.sum("total_enrollments"), F.lit(0)).alias("total_enrollments"),
                F.coalesce(F.sum("completed"), F.lit(0)).alias("completed"))
           .withColumn("completion_rate_pct", pct_half_up("completed", "total_enrollments")))
    return conform(out, "course_code string, title string, total_enrollments bigint, completed bigint, "
                        "completion_rate_pct decimal(5,2)")


def ontime_by_assignment_title(src, data_dir=None) -> DataFrame:
    """Submissions on time and late per (assignment title, type, deadline)."""
    t = as_tables(src, data_dir)
    out = (t.assignments.select("assignment_id", "title", "atype", "deadline")
           .join(_submission_counts(t), "assignment_id", "left")
           .groupBy("title", "atype", "deadline")
           .agg(F.coalesce(F.sum("total_submissions"), F.lit(0)).alias("total_submissions"),
                F.coalesce(F.sum("on_time"), F.lit(0)).alias("on_time"),
                F.coalesce(F.sum("late"), F.lit(0)).alias("late")))
    return conform(out, "title string, atype string, deadline timestamp_ntz, total_submissions bigint, "
                        "on_time bigint, late bigint")


def popular_titles_having(src, data_dir=None, min_exclusive: int = 3) -> DataFrame:
    """Course titles with more than ``min_exclusive`` enrollments in total."""
    t = as_tables(src, data_dir)
    per_course = t.once("enrollments", "enrollment_id", "course_id").groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"))
    out = (per_course.join(t.courses.select("course_id", "title"), "course_id")
           .groupBy("title").agg(F.sum("n").alias("enrollments"))
           .filter(F.col("enrollments") > min_exclusive))
    return conform(out, "title string, enrollments bigint")


def usage_in_range(src, data_dir=None, start: str = "2026-01-01 00:00:00",
                   end: str = "2026-02-01 00:00:00") -> DataFrame:
    """Log rows with start <= created_at < end (pushed to the parquet scan), each log_id once."""
    t = as_tables(src, data_dir)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    rows = t.logs_all.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi)).dropDuplicates(["log_id"])
    return conform(rows, "log_id bigint, user_id bigint, session_id string, action_type string, "
                         "entity_type string, entity_id bigint, duration_sec int, created_at timestamp_ntz")


