"""Where enrollments stand out, and where a student can still enroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, is_value
from courselake.functions.ranking import global_position
from courselake.sources.raw import as_tables


def first_open_course(src, data_dir=None) -> DataFrame:
    """For every student the published course with the smallest id that they never enrolled in.

    Published courses are numbered in order. A student's own numbers, sorted, equal 1, 2, 3 ... up to
    the first gap, so students are compared with their own enrollments only, never with all courses.
    """
    t = as_tables(src, data_dir)
    courses = global_position(t.courses.filter(is_value("status", "Published")).select("course_id").distinct(), ["course_id"], "number")
    taken = t.enrollments_all.select("student_id", "course_id").join(courses, "course_id").select("student_id", "number").distinct()
    in_order = Window.partitionBy("student_id").orderBy("number")
    gaps = (taken.withColumn("nth", F.row_number().over(in_order)).groupBy("student_id")
            .agg((F.count_if(F.col("number") == F.col("nth")) + 1).alias("number")))
    students = t.users.filter(is_value("role", "Student")).select(F.col("user_id").alias("student_id"))
    out = students.join(gaps, "student_id", "left").fillna(1, ["number"]).join(courses, "number", "left")
    return conform(out, "student_id bigint, course_id bigint")


def above_average_enrollment(src, data_dir=None) -> DataFrame:
    """Courses with more enrollments than the mean over all courses, those without any included.

    The mean is a subquery of the same plan; sums are compared, so no rounding decides.
    """
    t = as_tables(src, data_dir)
    counts = t.once("enrollments", "enrollment_id", "course_id").groupBy("course_id").agg(F.count(F.lit(1)).alias("enrollments"))
    courses = t.courses.select("course_id").join(counts, "course_id", "left").fillna(0, ["enrollments"])
    whole = courses.agg(F.struct(F.sum("enrollments").alias("enrollments"), F.count(F.lit(1)).alias("courses"))).scalar()
    out = courses.withColumn("whole", whole).filter(F.col("enrollments") * F.col("whole.courses") > F.col("whole.enrollments"))
    return conform(out.withColumn("average", F.col("whole.enrollments") / F.col("whole.courses")),
                   "course_id bigint, enrollments bigint, average double")
