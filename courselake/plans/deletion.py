"""Deleting rows of any table together with everything that depends on them.

References between entities form a graph. Some cascade: whoever refers to a deleted row goes along
(a submission's grades). All others restrict: while a row that stays refers to it, nothing is deleted.
Both are listed once, and every deletion follows the same graph from the requested rows downwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, is_value
from courselake.operators.forum import threads_frame
from courselake.operators.row_rules import entity_rows, table_of
from courselake.operators.rules import FOREIGN_KEYS, ID_COLUMN
from courselake.plans import store
from courselake.session import run_dir
from courselake.sources.raw import RAW_TABLES, Tables, as_tables

#: Entity, its referring column and the entity that takes it along; owners come before what they own.
CASCADES = [
    ("modules", "course_id", "courses"), ("materials", "module_id", "modules"), ("assignments", "course_id", "courses"),
    ("questions", "assignment_id", "assignments"), ("question_options", "question_id", "questions"), ("forum_threads", "course_id", "courses"),
    ("forum_posts", "thread_id", "forum_threads"), ("student_answers", "submission_id", "submissions"), ("grades", "submission_id", "submissions"),
]

#: All other references. A post's course is its thread's, so the thread stands for it.
RESTRICTS = [(entity, column, target) for rule, entity, column, target, _ in FOREIGN_KEYS
             if (entity, column, target) not in CASCADES and rule != "forum_posts.course_id"]

_REQUEST = ["entity", "row_id"]


def _id(entity: str) -> str:
    return ID_COLUMN.get(entity, "thread_id")


def _rows(t: Tables, entity: str) -> DataFrame:
    return threads_frame(t) if entity == "forum_threads" else entity_rows(t, entity)


def dependents(t: Tables, requests: DataFrame, entities: set[str]) -> DataFrame:
    """(entity, row_id, member, member_id): every request (entity, row_id) with all rows that go with it, itself included.

    ``entities`` names the entities that requests are about. One join for each cascading reference
    that can be reached from them.
    """
    found = {e: requests.filter(F.col("entity") == e).select(*_REQUEST, F.col("row_id").alias("member_id")) for e in sorted(entities)}
    for child, column, owner in CASCADES:
        if owner in found:
            rows = _rows(t, child).select(F.col(_id(child)).alias("_child"), F.col(column).alias("member_id"))
            gone = found[owner].join(rows, "member_id").select(*_REQUEST, F.col("_child").alias("member_id"))
            found[child] = found[child].unionByName(gone) if child in found else gone
    return reduce(DataFrame.unionByName, [df.withColumn("member", F.lit(e)) for e, df in found.items()]).distinct()


def obstacles(t: Tables, members: DataFrame, entities: set[str]) -> DataFrame:
    """(entity, row_id, blocked_by): requests that a row which would stay refers to, and that row's table."""
    reached = set(entities)
    for child, _, owner in CASCADES:
        reached |= {child} if owner in reached else set()
    found = []
    for child, column, target in RESTRICTS:
        if target in reached:
            rows = _rows(t, child).select(F.col(_id(child)).alias("_child"), F.col(column).alias("member_id")).filter("member_id is not null")
            refers = members.filter(F.col("member") == target).join(rows, "member_id").select(*_REQUEST, F.col("_child").alias("member_id"))
            if child in reached:
                refers = refers.join(members.filter(F.col("member") == child), [*_REQUEST, "member_id"], "left_anti")
            found.append(refers.select(*_REQUEST, F.lit(table_of(child)).alias("blocked_by")))
    return reduce(DataFrame.unionByName, found).distinct()


def delete_rows(t: Tables, requests: DataFrame, root: str) -> DataFrame:
    """Delete the requested rows (entity, row_id) with all that depends on them, unless something else needs them.

    Each request is judged alone, on the tables as they are. Writes every table that loses rows, and
    ``blocked_requests`` with the tables that block each. Returns (entity, row_id, outcome, removed):
    how many rows go for the request, itself included.
    """
    store.publish(t.spark, root, {"deletion_requests": requests.distinct()})
    requests = store.read_table(t.spark, root, "deletion_requests")
    # At most one value for each kind of entity.
    entities = {r.entity for r in requests.select("entity").distinct().collect()}
    if not entities:
        return requests.select(*_REQUEST, F.lit("").alias("outcome"), F.lit(0).alias("removed"))
    store.publish(t.spark, root, {"deletion_members": dependents(t, requests, entities)})
    members = store.read_table(t.spark, root, "deletion_members")
    blocked = obstacles(t, members, entities).groupBy(*_REQUEST).agg(F.array_sort(F.collect_set("blocked_by")).alias("blocked_by"))
    store.publish(t.spark, root, {"blocked_requests": blocked})
    blocked = store.read_table(t.spark, root, "blocked_requests")
    going = members.join(blocked, _REQUEST, "left_anti")
    tables = {"forum_posts" if r.member == "forum_threads" else r.member for r in going.select("member").distinct().collect()}
    store.publish(t.spark, root, {name: t.raw(name).join(going.filter(F.col("member") == name).select(F.col("member_id").alias(ID_COLUMN[name])),
                                                         ID_COLUMN[name], "left_anti") for name in RAW_TABLES if name in tables})
    counts = going.groupBy(*_REQUEST).agg(F.count(F.lit(1)).alias("removed"))
    return requests.join(counts, _REQUEST, "left").select(
        *_REQUEST, F.when(F.col("removed").isNull(), "blocked").otherwise("deleted").alias("outcome"), F.coalesce("removed", F.lit(0)).alias("removed"))


def obsolete_rows(t: Tables) -> DataFrame:
    """(entity, row_id) to clean up: banned users, rejected submissions, assignments and threads of archived courses."""
    archived = t.courses.filter(is_value("status", "Archived")).select("course_id")
    wanted = {"users": t.users.filter(is_value("status", "Banned")).select("user_id"),
              "submissions": t.submissions.filter(is_value("status", "Rejected")).select("submission_id"),
              "assignments": t.assignments.join(archived, "course_id", "left_semi").select("assignment_id"),
              "forum_threads": threads_frame(t).join(archived, "course_id", "left_semi").select("thread_id")}
    return reduce(DataFrame.unionByName, [df.toDF("row_id").select(F.lit(e).alias("entity"), "row_id") for e, df in wanted.items()])


def delete_cascade(src, data_dir=None, root: str | None = None) -> DataFrame:
    """Clean up all obsolete rows with what depends on them, and tell for each whether it could go."""
    t = as_tables(src, data_dir)
    out = delete_rows(t, obsolete_rows(t), root or run_dir(t.spark, "deletion"))
    return conform(out, "entity string, row_id bigint, outcome string, removed bigint")
