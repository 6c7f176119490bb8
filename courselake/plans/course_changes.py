"""Batches that change courses, their modules and missing submissions.

Each job decides about the whole batch, writes the changed tables and the refusals as one snapshot
under ``root`` (a new run folder by default), and returns one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, is_value
from courselake.functions.ranking import next_ids
from courselake.operators.progress import access_pairs
from courselake.operators.rules import keep_module_failures
from courselake.plans import store
from courselake.session import run_dir
from courselake.sources.raw import as_tables


def publish_courses(src, data_dir=None, root: str | None = None) -> DataFrame:
    """Create every requested course as a draft with its modules, then give it the wanted status.

    A course whose owner is no instructor isn't created (``wrong_owner``); one that should be
    published but has no module stays a draft (``no_module``).
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "publish_courses")
    owners = t.users.filter(is_value("role", "Instructor")).select(F.col("user_id").alias("instructor_id"),
                                                                  F.lit(True).alias("_owner"))
    filled = t.modules.select("course_id").distinct().withColumn("_filled", F.lit(True))
    outcome = (F.when(F.col("_owner").isNull(), "wrong_owner")
               .when(is_value("status", "Published") & F.col("_filled").isNull(), "no_module").otherwise("accepted"))
    decided = (t.courses.join(owners, "instructor_id", "left").join(filled, "course_id", "left")
               .withColumn("outcome", outcome)
               .withColumn("status", F.when(F.col("outcome") == "accepted", F.col("status"))
                           .when(F.col("outcome") == "no_module", "Draft")))
    store.publish(t.spark, root, {"course_requests": decided.select(*t.courses.columns, "outcome")})
    decided = store.read_table(t.spark, root, "course_requests")
    created = decided.filter("outcome <> 'wrong_owner'").select(*t.courses.columns)
    store.publish(t.spark, root, {
        "courses": created, "modules": t.modules.join(created.select("course_id"), "course_id", "left_semi"),
        "refused_courses": decided.filter("outcome <> 'accepted'").select("course_id", "outcome")})
    return conform(decided, "course_id bigint, outcome string, status string")


def module_deletions(t, wanted: DataFrame) -> DataFrame:
    """``wanted`` (module_id, course_id) with the course's owner and the outcome of the owner's batch.

    One published course that would lose its last module refuses everything its owner asks for.
    """
    courses = t.courses.select("course_id", "instructor_id", is_value("status", "Published").alias("_live"))
    batch = wanted.select("module_id", "course_id").join(courses, "course_id")
    left = (t.modules.select("module_id", "course_id")
            .join(wanted.select("module_id"), "module_id", "left_anti").select("course_id").distinct())
    refused = (batch.filter("_live").select("course_id", "instructor_id").distinct()
               .join(left, "course_id", "left_anti").select("instructor_id").distinct()
               .withColumn("_refused", F.lit(True)))
    return (batch.join(refused, "instructor_id", "left")
            .withColumn("outcome", F.when(F.col("_refused"), "refused").otherwise("deleted"))
            .drop("_refused", "_live"))


def delete_modules(src, data_dir=None, root: str | None = None) -> DataFrame:
    """Delete all modules without materials, one batch per course owner, and write the modules that remain."""
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "delete_modules")
    wanted = t.modules.filter(F.coalesce(F.size("materials"), F.lit(0)) <= 0)
    store.publish(t.spark, root, {"module_deletions": module_deletions(t, wanted)})
    decided = store.read_table(t.spark, root, "module_deletions")
    gone = decided.filter("outcome = 'deleted'").select("module_id")
    store.publish(t.spark, root, {"modules": t.modules.join(gone, "module_id", "left_anti")})
    return conform(decided, "module_id bigint, course_id bigint, instructor_id bigint, outcome string")


def delete_modules_together(src, data_dir=None, root: str | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Delete a batch of modules (by default all without materials) as a whole or not at all.

    One published course that would lose its last module refuses the batch, and the modules are
    written as they were. Returns the courses that refuse it, with how many of their modules it names.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "delete_modules_together")
    if wanted is None:
        wanted = t.modules.filter(F.size("materials") == 0)
    store.publish(t.spark, root, {"refusing_courses": keep_module_failures(t, wanted)})
    refusing = store.read_table(t.spark, root, "refusing_courses")
    left = t.modules.join(wanted.select("module_id"), "module_id", "left_anti") if refusing.isEmpty() else t.modules
    store.publish(t.spark, root, {"modules": left})
    return conform(refusing, "course_id bigint, deleted_modules bigint")


# The materials that every module gets: heading, type and last part of the address, in order.
STANDARD_MATERIALS = [("Lecture Slides", "Slide", "slides"), ("Reading Material", "Document", "reading"), ("Video Lecture", "Video", "video"),
                      ("Practice Exercises", "Document", "exercises"), ("Reference Link", "Link", "reference")]


def materials_expand(src, data_dir=None, root: str | None = None, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Give every module its standard materials, besides those it has, and write the modules.

    Each module row builds its own list, so the cross with the materials is no join. New ids continue
    after the largest stored one: five for each module id.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "materials")
    largest = t.modules.select(F.explode("materials.material_id").alias("id")).agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    smallest = t.modules.agg(F.min("module_id")).scalar()
    count = len(STANDARD_MATERIALS)
    new = F.array(*(F.struct(
        (F.col("_largest") + (F.col("module_id") - F.col("_smallest")) * count + i).alias("material_id"),
        F.concat(F.lit(f"{heading}: "), "title").alias("title"), F.lit(kind).alias("material_type"),
        F.concat(F.lit("/course/"), "course_id", F.lit("/module/"), "module_id", F.lit(f"/{slug}")).alias("content_url"),
        F.lit(i).alias("order_index"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
        for i, (heading, kind, slug) in enumerate(STANDARD_MATERIALS, 1)))
    modules = t.modules.withColumn("_largest", largest).withColumn("_smallest", smallest).withColumn("_new", new)
    store.publish(t.spark, root, {"modules": modules.withColumn("materials", F.concat(F.coalesce("materials", F.array()), "_new")).select(
        *t.modules.columns)})
    added = store.read_table(t.spark, root, "modules").select("module_id", F.explode(F.slice("materials", -count, count)).alias("m"))
    return conform(added.select("module_id", "m.*"), "module_id bigint, order_index int, title string, material_type string, content_url string")


def insert_missing_submissions(src, data_dir=None, root: str | None = None,
                               as_of: str = "2026-03-01 00:00:00") -> DataFrame:
    """Add a first submission for every assignment that a student with access hasn't handed in.

    Running it again on the written submissions adds nothing.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "missing_submissions")
    now = F.lit(as_of).cast("timestamp_ntz")
    late = now > F.col("deadline")
    first = t.submissions.filter("attempt = 1").select("assignment_id", "student_id")
    missing = (access_pairs(t).select("student_id", "course_id")
               .join(t.assignments.select("assignment_id", "course_id", "deadline", "late_policy"), "course_id")
               .join(first, ["assignment_id", "student_id"], "left_anti")
               .select("assignment_id", "student_id", now.alias("submitted_at"), late.alias("is_late"),
                       F.when(late & is_value("late_policy", "RejectLate"), "Rejected").otherwise("Submitted")
                       .alias("status"), F.lit(1).alias("attempt")))
    new = next_ids(missing, ["assignment_id", "student_id"], t.submissions, "submission_id")
    store.publish(t.spark, root, {"submissions": t.submissions.unionByName(new, allowMissingColumns=True)})
    return conform(new, "assignment_id bigint, student_id bigint, is_late boolean, status string")
