"""Popularity-based course recommendations for all students at once.

A student's candidates are the Published courses of the categories they
have enrolled in, minus courses they are enrolled in (any status) or were
already shown, clicked or enrolled from; Ignored recommendations may come
back. Candidates are ranked by popularity (distinct enrollments), then
course_id, and the first ``top_n`` are kept.

Rank pruning: courses are ranked once per category. A student can only
need, from a category, the first ``top_n`` + (their excluded courses in
that category) ranks, so each (student, category) expands to exactly that
many (category, rank) keys and meets the ranked list by an equi-join,
never by a per-student cross product of a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, in_values, is_value, recommendation_score
from courselake.functions.ranking import global_position
from courselake.sources.raw import as_tables

REASON = "Similar to categories you study"


def course_popularity(t) -> DataFrame:
    """(course_id, popularity): distinct enrollment ids of the course, any status."""
    return t.enrollments_all.groupBy("course_id").agg(F.countDistinct("enrollment_id").alias("popularity"))


def recommendation_frame(t, top_n: int = 5) -> DataFrame:
    students = t.users.filter(is_value("role", "Student")).select(F.col("user_id").alias("student_id"))
    course_cat = t.courses.filter(F.col("category_id").isNotNull()).select("course_id", "category_id")
    published = (t.courses.filter(is_value("status", "Published") & F.col("category_id").isNotNull())
                 .select("course_id", "category_id")
                 .join(course_popularity(t), "course_id", "left")
                 .withColumn("popularity", F.coalesce("popularity", F.lit(0))))
    # Rank inside each category = position in the whole order less the category's first position,
    # so a category with very many courses needs no task of its own.
    placed = global_position(published, ["category_id", F.desc("popularity"), "course_id"], "place")
    ranked = (placed.join(placed.groupBy("category_id").agg(F.min("place").alias("first")), "category_id")
              .withColumn("crank", (F.col("place") - F.col("first") + 1).cast("int")).drop("place", "first"))
    studied = (t.enrollments_all.select("student_id", "course_id").distinct()
               .join(course_cat, "course_id").select("student_id", "category_id").distinct()
               .join(students, "student_id", "left_semi"))
    seen = (t.recommendations.filter(in_values("status", ("Shown", "Clicked", "Enrolled")))
            .select("student_id", "course_id"))
    excluded = t.enrollments_all.select("student_id", "course_id").unionByName(seen).distinct()
    excluded_per_cat = (excluded.join(published.select("course_id", "category_id"), "course_id")
                        .groupBy("student_id", "category_id").agg(F.count(F.lit(1)).alias("n_excl")))
    wanted = (studied.join(excluded_per_cat, ["student_id", "category_id"], "left")
              .withColumn("need", F.lit(top_n) + F.coalesce("n_excl", F.lit(0)))
              .select("student_id", "category_id", F.explode(F.sequence(F.lit(1), F.col("need"))).alias("crank")))
    candidates = (wanted.join(ranked, ["category_id", "crank"])
                  .join(excluded, ["student_id", "course_id"], "left_anti"))
    w = Window.partitionBy("student_id").orderBy(F.desc("popularity"), "course_id")
    top = candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return top.withColumn("score", recommendation_score("popularity"))


RECOMMENDED = "student_id bigint, course_id bigint, rank int, popularity bigint, score decimal(5,4)"


def recommend_courses(src, data_dir=None, top_n: int = 5) -> DataFrame:
    """Up to ``top_n`` recommended courses per student with popularity and score."""
    t = as_tables(src, data_dir)
    return conform(recommendation_frame(t, top_n), RECOMMENDED)


def publish_recommendations(src, data_dir=None, root: str = None, top_n: int = 5,
                            as_of: str = "2026-07-01 00:00:00") -> str:
    """Append the recommendations with status Shown and the standard reason."""
    from courselake.functions.ranking import next_ids
    from courselake.plans import store
    t = as_tables(src, data_dir)
    store.publish(t.spark, root, {"new_recommendations": recommendation_frame(t, top_n)})
    recs = store.read_table(t.spark, root, "new_recommendations")
    new_rows = (next_ids(recs, ["student_id", "rank"], t.recommendations, "recommendation_id")
                .select("recommendation_id", "student_id", "course_id",
                        F.lit(REASON).alias("reason"), "score", F.lit("Shown").alias("status"),
                        F.lit(as_of).cast("timestamp_ntz").alias("created_at")))
    return store.publish(t.spark, root, {"recommendations": t.recommendations.unionByName(new_rows)})


def has_recommendations(src, data_dir=None) -> DataFrame:
    """Per student: live (Shown or Clicked) recommendations and whether there are any."""
    t = as_tables(src, data_dir)
    students = t.users.filter(is_value("role", "Student")).select(F.col("user_id").alias("student_id"))
    live = (t.recommendations.filter(in_values("status", ("Shown", "Clicked")))
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("live")))
    out = (students.join(live, "student_id", "left").fillna(0, ["live"])
           .withColumn("has_live", F.col("live") > 0))
    return conform(out, "student_id bigint, live bigint, has_live boolean")
