"""Analyses for course owners: quiz questions, engagement, overlapping courses, catalog filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, count_if, key
from courselake.operators.progress import access_pairs, enrolled_pairs
from courselake.operators.rules import answers_frame, options_frame, questions_frame
from courselake.sources.raw import as_tables


def _correlation(n: str, sx: str, sy: str, sxy: str, syy: str) -> Column:
    """Pearson correlation of a 0/1 value x with a whole number y, from exact sums; null where one is constant."""
    n, sx, sy, sxy, syy = (F.col(c).cast("decimal(19,0)") for c in (n, sx, sy, sxy, syy))
    spread_x = (n * sx - sx * sx).cast("double")
    spread_y = (n * syy - sy * sy).cast("double")
    both = (n * sxy - sx * sy).cast("double")
    return F.when((spread_x > 0) & (spread_y > 0), F.round(both / F.sqrt(spread_x) / F.sqrt(spread_y), 6))


def quiz_item_analysis(src, data_dir=None) -> DataFrame:
    """Difficulty and discrimination of every question.

    Difficulty is the share of correct answers. Discrimination tells whether those who get the question
    right also do well on the rest of the same submission; a low or negative value marks a faulty question.
    """
    t = as_tables(src, data_dir)
    questions = questions_frame(t).select("question_id", "assignment_id")
    correct = (options_frame(t).filter("is_correct")
               .select(F.col("option_id").alias("selected_option_id"), F.lit(1).alias("x")).distinct())
    answers = (answers_frame(t).select("submission_id", "question_id", "selected_option_id")
               .join(questions, "question_id", "left_semi").join(correct, "selected_option_id", "left")
               .withColumn("x", F.coalesce("x", F.lit(0))))
    y = F.sum("x").over(Window.partitionBy("submission_id")) - F.col("x")
    stats = (answers.withColumn("y", y).groupBy("question_id")
             .agg(F.count(F.lit(1)).alias("answers"), count_if(F.col("selected_option_id").isNull()).alias("blanks"),
                  F.sum("x").alias("correct"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
                  F.sum(F.col("y") * F.col("y")).alias("syy")))
    out = (questions.join(stats, "question_id", "left")
           .withColumn("discrimination", _correlation("answers", "correct", "sy", "sxy", "syy"))
           .withColumn("difficulty", F.col("correct") / F.col("answers"))
           .fillna(0, ["answers", "blanks", "correct"]))
    return conform(out, "question_id bigint, assignment_id bigint, answers bigint, blanks bigint, correct bigint, "
                        "difficulty double, discrimination double")


def _course_of_entity(t) -> DataFrame:
    """(kind, entity_id, course_id) of everything in a course that a log row can name."""
    materials = t.modules.select("course_id", F.explode("materials.material_id").alias("entity_id"))
    threads = (t.forum_posts.groupBy(F.col("thread_id").alias("entity_id"))
               .agg(F.min(F.struct("created_at", "post_id", "course_id")).alias("first"))
               .select("entity_id", F.col("first.course_id").alias("course_id")))
    parts = {"course": t.courses.select("course_id", F.col("course_id").alias("entity_id")),
             "assignment": t.assignments.select("course_id", F.col("assignment_id").alias("entity_id")),
             "material": materials, "thread": threads}
    out = None
    for kind, part in parts.items():
        part = part.select(F.lit(kind).alias("kind"), "entity_id", "course_id")
        out = part if out is None else out.unionByName(part)
    return out


def course_engagement(src, data_dir=None) -> DataFrame:
    """Per course: logged actions, users and time on everything in it, and students who never showed up.

    Log rows are summed per entity and user before they meet the courses, so neither a busy user nor
    a popular course gathers raw rows in one task.
    """
    t = as_tables(src, data_dir)
    logs = t.once("interaction_logs", "log_id", "user_id", "entity_type", "entity_id", "duration_sec")
    use = (logs.groupBy(key("entity_type").alias("kind"), "entity_id", "user_id")
           .agg(F.count(F.lit(1)).alias("actions"), F.sum(F.col("duration_sec").cast("bigint")).alias("duration"))
           .join(_course_of_entity(t), ["kind", "entity_id"])
           .select("course_id", "user_id", "actions", F.coalesce("duration", F.lit(0)).alias("duration"),
                   F.lit(0).alias("access")))
    access = access_pairs(t).select("course_id", F.col("student_id").alias("user_id"), F.lit(0).alias("actions"),
                                    F.lit(0).alias("duration"), F.lit(1).alias("access"))
    people = (use.unionByName(access).groupBy("course_id", "user_id")
              .agg(F.sum("actions").alias("actions"), F.sum("duration").alias("duration"),
                   F.max("access").alias("access")))
    has_access, seen = F.col("access") == 1, F.col("actions") > 0
    per_course = people.groupBy("course_id").agg(
        F.sum("actions").alias("actions"), count_if(seen & F.col("user_id").isNotNull()).alias("active_users"),
        F.sum("duration").alias("total_duration_sec"), count_if(has_access).alias("students"),
        count_if(has_access & ~seen).alias("silent_students"))
    out = t.courses.select("course_id").join(per_course, "course_id", "left").fillna(0)
    return conform(out, "course_id bigint, actions bigint, active_users bigint, total_duration_sec bigint, "
                        "students bigint, silent_students bigint")


def _pairs_per_student(taken: DataFrame, block: int) -> DataFrame:
    """(a, b): every pair of courses of one student, a < b.

    A student's courses are dealt into blocks of about ``block``, and each pair of blocks is joined under
    a key of its own, so one student with very many courses keeps many tasks busy instead of one.
    """
    blocks = taken.groupBy("student_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = taken.join(blocks, "student_id").withColumn("own", F.pmod(F.xxhash64("course_id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    left = dealt.select("student_id", F.col("own").alias("block_a"), F.col("other").alias("block_b"), F.col("course_id").alias("a"))
    right = dealt.select("student_id", F.col("other").alias("block_a"), F.col("own").alias("block_b"), F.col("course_id").alias("b"))
    return left.join(right, ["student_id", "block_a", "block_b"]).filter("a < b").select("a", "b")


def courses_taken_together(src, data_dir=None, top_n: int = 5, block: int = 1000) -> DataFrame:
    """For every course, the ``top_n`` others whose students overlap most (shared / students of either).

    Each student contributes the pairs of their own courses, every pair once; counts are combined before
    the shuffle. Quotients of counts below 2^26 compare exactly as doubles.
    """
    t = as_tables(src, data_dir)
    taken = enrolled_pairs(t).select("student_id", "course_id").distinct()
    sizes = taken.groupBy("course_id").agg(F.count(F.lit(1)).alias("students"))
    shared = (_pairs_per_student(taken, block).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
              .join(sizes.toDF("a", "students_a"), "a").join(sizes.toDF("b", "students_b"), "b")
              .withColumn("similarity", F.col("shared") / (F.col("students_a") + F.col("students_b") - F.col("shared"))))
    both_ways = shared.select(
        F.explode(F.array(F.struct(F.col("a").alias("course_id"), F.col("b").alias("other_course_id")),
                          F.struct(F.col("b").alias("course_id"), F.col("a").alias("other_course_id")))).alias("pair"),
        "shared", "similarity").select("pair.*", "shared", "similarity")
    w = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "other_course_id")
    return conform(both_ways.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n),
                   "course_id bigint, other_course_id bigint, rank int, shared bigint, similarity double")


def _cleaned(c) -> Column:
    """A search input without surrounding white space, in the form that comparisons use."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def catalog_filter_counts(src, data_dir=None, texts=("", " data "), levels=("", "Beginner", "Intermediate", "Advanced"),
                          statuses=("", "Published", "Draft", "Archived")) -> DataFrame:
    """How many catalog courses every combination of search inputs finds, zero included.

    Each course counts towards the combinations that it fits: per field its own value and the empty
    input. The combinations then look their count up, so no course is compared with every combination.
    """
    t = as_tables(src, data_dir)
    owners = t.users.select(F.col("user_id").alias("instructor_id"))
    rows = (t.courses.select("title", "course_code", "level", "status", "category_id", "instructor_id")
            .join(owners, "instructor_id", "left_semi")
            .join(t.categories.select("category_id", "category_name"), "category_id", "left"))

    def fits(value: Column) -> Column:
        return F.explode(F.array_distinct(F.array_compact(F.array(F.lit(""), value))))

    found = F.array(*[F.when(F.lower("title").contains(w) | F.lower("course_code").contains(w), F.lit(w))
                      for w in sorted({x.strip().lower() for x in texts})])
    counts = (rows.select(F.explode(F.array_compact(found)).alias("k_q"), key("level").alias("l"),
                          key("category_name").alias("c"), key("status").alias("s"))
              .groupBy("k_q", "l", "c", "s").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("k_level", fits(F.col("l"))).withColumn("k_category", fits(F.col("c")))
              .withColumn("k_status", fits(F.col("s")))
              .groupBy("k_q", "k_level", "k_category", "k_status").agg(F.sum("n").alias("courses")))
    used = rows.select("category_name").filter("category_name IS NOT NULL").distinct()
    blank = t.spark.range(1).select(F.lit("").alias("category_name"))
    inputs = used.unionByName(blank).distinct().withColumnRenamed("category_name", "category")
    for name, values in (("q", texts), ("level", levels), ("status", statuses)):
        inputs = inputs.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    for name in ("q", "level", "category", "status"):
        inputs = inputs.withColumn(f"k_{name}", _cleaned(F.col(name)))
    out = inputs.join(counts, ["k_q", "k_level", "k_category", "k_status"], "left").fillna(0, ["courses"])
    return conform(out, "q string, level string, category string, status string, courses bigint")
