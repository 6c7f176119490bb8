"""Certificate views: the printable sheet and the most recent issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, percent_text
from courselake.functions.ranking import top_n
from courselake.sources.raw import as_tables


def certificate_sheet(src, data_dir=None) -> DataFrame:
    """Printable data of every certificate whose student, course and instructor exist.

    score_text rounds the score's nearest double to one decimal, ties to
    even on the exact binary value (92.25 -> '92.2', 92.35 -> '92.3');
    issued_text is dd/MM/yyyy.
    """
    t = as_tables(src, data_dir)
    students = t.users.select(F.col("user_id").alias("student_id"), F.col("full_name").alias("student_name"))
    instructors = t.users.select(F.col("user_id").alias("instructor_id"),
                                 F.col("full_name").alias("instructor_name"))
    courses = t.courses.select("course_id", "course_code", F.col("title").alias("course_title"), "instructor_id")
    out = (t.certificates.join(students, "student_id").join(courses, "course_id").join(instructors, "instructor_id")
           .withColumn("score_text", percent_text("final_score"))
           .withColumn("issued_text", F.date_format("issued_at", "dd/MM/yyyy")))
    return conform(out, "certificate_id bigint, certificate_code string, student_id bigint, course_id bigint, "
                        "student_name string, course_code string, course_title string, instructor_name string, "
                        "final_score decimal(5,2), issued_at timestamp_ntz, score_text string, issued_text string")


def recent_certificates(src, data_dir=None, top_n_rows: int = 8) -> DataFrame:
    """The most recently issued certificates whose student and course exist."""
    t = as_tables(src, data_dir)
    rows = (t.certificates.join(t.users.select(F.col("user_id").alias("student_id"),
                                               F.col("full_name").alias("student_name")), "student_id")
            .join(t.courses.select("course_id", F.col("title").alias("course_title")), "course_id"))
    ranked = top_n(rows, [F.desc("issued_at"), F.desc("certificate_id")], top_n_rows)
    return conform(ranked, "rank int, certificate_id bigint, certificate_code string, final_score decimal(5,2), "
                           "issued_at timestamp_ntz, student_name string, course_title string")
