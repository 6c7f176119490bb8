"""Course access, progress, final grades and the per-student views built on them.

The platform computes progress and final grade one (student, course) at a
time; here each is one keyed aggregate for all pairs, joined where needed.

* progress = share of the course's assignments with a Graded submission.
* final grade = mean over all assignments of the course of the best graded
  percent (missing work counts as 0); null when the course has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, in_values, is_value, mean_half_away, pct_half_up
from courselake.sources.raw import as_tables

PASS_MARK = 80


def enrolled_pairs(t) -> DataFrame:
    """Distinct (student_id, course_id) of enrollments, any status."""
    return t.enrollments_all.select("student_id", "course_id").distinct()


def access_pairs(t) -> DataFrame:
    """Distinct (student_id, course_id) with an Active or Completed enrollment."""
    return (t.enrollments_all.filter(in_values("status", ("Active", "Completed")))
            .select("student_id", "course_id").distinct())


def assignments_per_course(t) -> DataFrame:
    """(course_id, total_assignments)."""
    return t.assignments.groupBy("course_id").agg(F.count(F.lit(1)).alias("total_assignments"))


def graded_assignments_done(t) -> DataFrame:
    """(student_id, course_id, done): distinct assignments with a Graded submission."""
    graded = t.submissions.filter(is_value("status", "Graded")).select("assignment_id", "student_id")
    return (graded.join(t.assignments.select("assignment_id", "course_id"), "assignment_id")
            .groupBy("student_id", "course_id").agg(F.countDistinct("assignment_id").alias("done")))


def best_percent_sums(t) -> DataFrame:
    """(student_id, course_id, pct_sum): sum over assignments of the best graded percent.

    Best percent of an assignment = max of 100 * score / max_score over the
    grades of the student's Graded submissions to it (0 when max_score is 0).
    Repeated grade rows cannot change a maximum, so no de-duplication.
    """
    graded = t.submissions.filter(is_value("status", "Graded")).select("submission_id", "assignment_id",
                                                                        "student_id")
    scores = t.grades_all.select("submission_id", "score")
    assignments = t.assignments.select("assignment_id", "course_id", "max_score")
    # 24 decimals each, so that thirds and the like add up; the sum is then snapped to 12.
    percent = (F.col("score") * F.lit(100)).cast("decimal(27,18)") / F.col("max_score")
    pct = F.when(F.col("max_score") > 0, percent).otherwise(F.lit(0))
    best = (graded.join(scores, "submission_id").join(assignments, "assignment_id")
            .groupBy("student_id", "course_id", "assignment_id").agg(F.max(pct).alias("best")))
    return best.groupBy("student_id", "course_id").agg(F.round(F.sum("best"), 12).alias("pct_sum"))


def progress_frame(t, pairs: DataFrame | None = None) -> DataFrame:
    """(student_id, course_id, total_assignments, done, progress_pct) for ``pairs``."""
    pairs = enrolled_pairs(t) if pairs is None else pairs
    out = (pairs.join(assignments_per_course(t), "course_id", "left")
           .join(graded_assignments_done(t), ["student_id", "course_id"], "left")
           .withColumn("total_assignments", F.coalesce("total_assignments", F.lit(0)))
           .withColumn("done", F.coalesce("done", F.lit(0))))
    return out.withColumn("progress_pct", F.coalesce(pct_half_up("done", "total_assignments"),
                                                     F.lit(0).cast("decimal(5,2)")))


def final_grade_frame(t, pairs: DataFrame | None = None) -> DataFrame:
    """(student_id, course_id, assignments, final_grade) for ``pairs``."""
    pairs = enrolled_pairs(t) if pairs is None else pairs
    out = (pairs.join(assignments_per_course(t).withColumnRenamed("total_assignments", "assignments"),
                      "course_id", "left")
           .join(best_percent_sums(t), ["student_id", "course_id"], "left")
           .withColumn("assignments", F.coalesce("assignments", F.lit(0))))
    return out.withColumn("final_grade",
                          mean_half_away(F.coalesce("pct_sum", F.lit(0)), "assignments"))


def course_access(src, data_dir=None) -> DataFrame:
    """Pairs with access: an Active or Completed enrollment (role and course status unchecked)."""
    t = as_tables(src, data_dir)
    return conform(access_pairs(t), "student_id bigint, course_id bigint")


def course_progress(src, data_dir=None) -> DataFrame:
    """Progress of every enrolled pair."""
    t = as_tables(src, data_dir)
    return conform(progress_frame(t), "student_id bigint, course_id bigint, total_assignments bigint, "
                                      "done bigint, progress_pct decimal(5,2)")


def course_final_grade(src, data_dir=None) -> DataFrame:
    """Final grade of every enrolled pair."""
    t = as_tables(src, data_dir)
    return conform(final_grade_frame(t), "student_id bigint, course_id bigint, assignments bigint, "
                                         "final_grade decimal(5,2)")


def passed_courses(src, data_dir=None, threshold: float = PASS_MARK) -> DataFrame:
    """Enrolled pairs whose final grade reaches ``threshold`` (null never passes)."""
    t = as_tables(src, data_dir)
    grades = final_grade_frame(t).filter(F.col("final_grade") >= F.lit(threshold).cast("decimal(5,2)"))
    return conform(grades, "student_id bigint, course_id bigint, final_grade decimal(5,2)")


def materials_frame(t) -> DataFrame:
    """One row per material with its module's course_id."""
    m = t.modules.select("module_id", "course_id", F.explode("materials").alias("m"))
    return m.select("module_id", "course_id", F.col("m.material_id").alias("material_id"), F.col("m.title").alias("title"),
                    F.col("m.material_type").alias("material_type"),
                    F.col("m.content_url").alias("content_url"), F.col("m.order_index").alias("order_index"),
                    F.col("m.created_at").alias("created_at"))


def accessible_materials(src, data_dir=None) -> DataFrame:
    """Every material each student can open through an Active or Completed enrollment."""
    t = as_tables(src, data_dir)
    courses = t.courses.select("course_id", F.col("title").alias("course_title"))
    pairs = access_pairs(t).join(courses, "course_id")
    out = pairs.join(materials_frame(t).drop("module_id", "order_index", "created_at"), "course_id")
    return conform(out, "student_id bigint, material_id bigint, course_id bigint, course_title string, "
                        "title string, material_type string, content_url string")


def student_dashboard(src, data_dir=None) -> DataFrame:
    """Per enrollment: course, status, progress, final grade, passed."""
    t = as_tables(src, data_dir)
    enr = (t.once("enrollments", "enrollment_id", "student_id", "course_id", "status")
           .withColumnRenamed("status", "enroll_status")
           .join(t.courses.select("course_id", "course_code", F.col("title").alias("course_title")), "course_id"))
    pairs = enr.select("student_id", "course_id").distinct()
    prog = progress_frame(t, pairs).select("student_id", "course_id", "progress_pct")
    final = final_grade_frame(t, pairs).select("student_id", "course_id", "final_grade")
    out = (enr.join(prog, ["student_id", "course_id"], "left").join(final, ["student_id", "course_id"], "left")
           .withColumn("passed", F.coalesce(F.col("final_grade") >= F.lit(PASS_MARK), F.lit(False))))
    return conform(out, "enrollment_id bigint, student_id bigint, course_id bigint, course_code string, "
                        "course_title string, enroll_status string, progress_pct decimal(5,2), "
                        "final_grade decimal(5,2), passed boolean")


def students_with_graded_work(src, data_dir=None) -> DataFrame:
    """Students with at least one graded submission, and how many."""
    t = as_tables(src, data_dir)
    graded = t.submissions.select("submission_id", "student_id").join(
        t.grades_all.select("submission_id"), "submission_id", "left_semi")
    return conform(graded.groupBy("student_id").agg(F.countDistinct("submission_id").alias("graded_submissions")),
                   "student_id bigint, graded_submissions bigint")


def enrolled_and_certified(src, data_dir=None) -> DataFrame:
    """Students present both among enrollments and among certificate holders."""
    t = as_tables(src, data_dir)
    return t.enrollments_all.select("student_id").intersect(t.certificates.select("student_id"))


def latest_submission(src, data_dir=None) -> DataFrame:
    """Latest attempt of every (assignment, student) with its score."""
    t = as_tables(src, data_dir)
    # max over a struct orders by its fields left to right: attempt, then submission_id.
    latest = (t.submissions.groupBy("assignment_id", "student_id")
              .agg(F.max(F.struct("attempt", "submission_id", "status", "is_late", "submitted_at")).alias("s"))
              .select("assignment_id", "student_id", "s.*"))
    last_grade = (t.grades_all.groupBy("submission_id")
                  .agg(F.max(F.struct("graded_at", "grade_id", "score")).alias("g"))
                  .select("submission_id", F.col("g.score").alias("score")))
    out = latest.join(last_grade, "submission_id", "left")
    return conform(out, "assignment_id bigint, student_id bigint, submission_id bigint, attempt int, "
                        "status string, is_late boolean, submitted_at timestamp_ntz, score decimal(5,2)")


def attempt_numbering(src, data_dir=None) -> DataFrame:
    """Recomputed attempt numbers by submission time, flagged where the stored one differs."""
    t = as_tables(src, data_dir)
    w = Window.partitionBy("assignment_id", "student_id").orderBy("submitted_at", "submission_id")
    out = (t.submissions.select("submission_id", "assignment_id", "student_id", F.col("attempt").alias("stored_attempt"),
                                "submitted_at")
           .withColumn("expected_attempt", F.row_number().over(w))
           .withColumn("mismatch", F.col("stored_attempt") != F.col("expected_attempt")))
    return conform(out, "submission_id bigint, assignment_id bigint, student_id bigint, stored_attempt int, "
                        "expected_attempt int, mismatch boolean")


def _submission_context(t) -> DataFrame:
    """Submissions whose assignment, course and student exist, with their titles and names."""
    a = t.assignments.select("assignment_id", "course_id", F.col("title").alias("assignment_title"), "atype",
                             "max_score")
    c = t.courses.select("course_id", F.col("title").alias("course_title"), "instructor_id")
    s = t.users.select(F.col("user_id").alias("student_id"), F.col("full_name").alias("student_name"))
    return (t.submissions.drop("answers", "content_url").join(a, "assignment_id").join(c, "course_id")
            .join(s, "student_id"))


def gradebook(src, data_dir=None) -> DataFrame:
    """Every submission with course, student, assignment and any grades."""
    t = as_tables(src, data_dir)
    graders = t.users.select(F.col("user_id").alias("graded_by"), F.col("full_name").alias("graded_by_name"))
    grades = t.once("grades", "grade_id", "submission_id", "score", "feedback", "graded_at", "graded_by")
    out = (_submission_context(t).join(grades, "submission_id", "left").join(graders, "graded_by", "left")
           .withColumnRenamed("status", "submission_status"))
    return conform(out, "course_id bigint, course_title string, student_id bigint, student_name string, "
                        "assignment_id bigint, assignment_title string, atype string, max_score decimal(5,2), "
                        "submission_id bigint, submitted_at timestamp_ntz, is_late boolean, "
                        "submission_status string, grade_id bigint, score decimal(5,2), feedback string, "
                        "graded_at timestamp_ntz, graded_by_name string")


def gradable_rows(t, instructor_id: int | None = None) -> DataFrame:
    ctx = _submission_context(t)
    if instructor_id is not None:
        ctx = ctx.filter(F.col("instructor_id") == F.lit(instructor_id))
    grades = t.once("grades", "grade_id", "submission_id", "score", "feedback")
    return ctx.join(grades, "submission_id", "left")


def gradable_submissions(src, data_dir=None, instructor_id: int | None = None) -> DataFrame:
    """Submissions to grade with any grades; ``instructor_id`` scopes to one owner (None = all)."""
    t = as_tables(src, data_dir)
    return conform(gradable_rows(t, instructor_id),
                   "submission_id bigint, grade_id bigint, instructor_id bigint, course_title string, "
                   "assignment_title string, max_score decimal(5,2), student_name string, status string, "
                   "is_late boolean, submitted_at timestamp_ntz, score decimal(5,2), feedback string")


def pending_by_instructor(src, data_dir=None) -> DataFrame:
    """Per instructor: gradable rows and those still waiting (no grade, status exactly 'Submitted')."""
    t = as_tables(src, data_dir)
    pending = F.col("grade_id").isNull() & (F.col("status") == F.lit("Submitted"))
    # Only ids are needed, so feedback texts stay out of the shuffle.
    rows = _submission_context(t).join(t.once("grades", "grade_id", "submission_id"), "submission_id", "left")
    out = (rows.groupBy("instructor_id")
           .agg(F.count(F.lit(1)).alias("total"),
                F.sum(F.when(pending, 1).otherwise(0)).alias("pending")))
    return conform(out, "instructor_id bigint, total bigint, pending bigint")


def student_course_list(src, data_dir=None) -> DataFrame:
    """Every enrollment with the student's name and the course title."""
    t = as_tables(src, data_dir)
    out = (t.once("enrollments", "enrollment_id", "student_id", "course_id", "status")
           .join(t.users.select(F.col("user_id").alias("student_id"), F.col("full_name").alias("student_name")),
                 "student_id")
           .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id"))
    return conform(out, "enrollment_id bigint, student_id bigint, student_name string, course_id bigint, "
                        "course_title string, status string")
