"""Merging user accounts that belong together, with everything that they own."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, key
from courselake.operators.rules import ID_COLUMN
from courselake.plans import store
from courselake.session import run_dir
from courselake.sources.raw import Tables, as_tables

#: Columns that refer to a user, by table.
USER_COLUMNS = {
    "courses": ["instructor_id"], "enrollments": ["student_id"], "submissions": ["student_id"], "certificates": ["student_id"],
    "recommendations": ["student_id"], "grades": ["graded_by"], "forum_posts": ["user_id", "thread_created_by"], "interaction_logs": ["user_id"],
}


def account_groups(users: DataFrame, work: str) -> DataFrame:
    """(user_id, kept_user_id) of every user who shares a username or an e-mail address with another one.

    Only shared values take part. In each round a user, and the one kept for them so far, learn the
    smallest id among those they share a value with, and then that one's own; ids only fall, so an
    unchanged sum ends the search. Every round is written under ``work``.
    """
    spark = users.sparkSession
    values = users.select("user_id", F.inline(F.array(*(
        F.struct(F.lit(c).alias("kind"), key(c).alias("value")) for c in ("username", "email"))))).filter("value <> ''")
    shared = values.groupBy("kind", "value").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).filter("low < high")
    values.join(shared, ["kind", "value"], "left_semi").write.parquet(os.path.join(work, "values"))
    values = spark.read.schema(values.schema).parquet(os.path.join(work, "values"))
    groups, number, last = values.select("user_id", F.col("user_id").alias("kept_user_id")).distinct(), 0, None
    while True:
        path = os.path.join(work, f"groups-{number}")
        groups.write.parquet(path)
        groups = spark.read.schema("user_id bigint, kept_user_id bigint").parquet(path)
        total = groups.agg(F.sum(F.col("kept_user_id").cast("decimal(38,0)"))).first()[0]
        if total == last:
            return groups
        members = values.join(groups, "user_id")
        lowest = members.groupBy("kind", "value").agg(F.min("kept_user_id").alias("low"))
        near = (members.join(lowest, ["kind", "value"]).select(F.explode(F.array("user_id", "kept_user_id")).alias("user_id"), "low")
                .groupBy("user_id").agg(F.min("low").alias("near")))
        groups = near.join(near.toDF("near", "far"), "near").select("user_id", F.least("near", "far").alias("kept_user_id"))
        number, last = number + 1, total


def _references(t: Tables, merged: DataFrame) -> DataFrame:
    """(table_name, user_id, moved): how often each table refers to a merged account, repeated rows once."""
    found = []
    for name, columns in USER_COLUMNS.items():
        rows = t.raw(name).select(ID_COLUMN[name], F.posexplode(F.array(*columns)).alias("place", "user_id"))
        found.append(rows.join(merged.select("user_id"), "user_id").distinct().select(F.lit(name).alias("table_name"), "user_id"))
    return reduce(DataFrame.unionByName, found).groupBy("table_name", "user_id").agg(F.count(F.lit(1)).alias("moved"))


def _moved(rows: DataFrame, columns: list[str], merged: DataFrame) -> DataFrame:
    out = rows
    for c in columns:
        kept = merged.select(F.col("user_id").alias(c), F.col("kept_user_id").alias("_kept"))
        out = out.join(kept, c, "left").withColumn(c, F.coalesce("_kept", c)).drop("_kept")
    return out.select(*rows.columns)


def merge_duplicate_accounts(src, data_dir=None, root: str | None = None) -> DataFrame:
    """Merge accounts that share a username or e-mail address into the one with the smallest id.

    Case and trailing blanks don't count, and a blank value links nobody. ``root`` receives the users
    that remain, every table that referred to a merged account, and ``merged_accounts``. Rows that come
    to share a key stay as they are. Returns one row per user, with how many references were moved.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "accounts")
    groups = account_groups(t.users, run_dir(t.spark, "account-groups"))
    merged = groups.filter("user_id <> kept_user_id")
    store.publish(t.spark, root, {"moved_references": _references(t, merged)})
    references = store.read_table(t.spark, root, "moved_references")
    # At most one value for each table that refers to users.
    changed = [r.table_name for r in references.select("table_name").distinct().collect()]
    store.publish(t.spark, root, {
        "users": t.users.join(merged, "user_id", "left_anti"), "merged_accounts": t.users.join(merged, "user_id"),
        **{name: _moved(t.raw(name), USER_COLUMNS[name], merged) for name in changed}})
    moved = references.groupBy("user_id").agg(F.sum("moved").alias("moved"))
    out = t.users.select("user_id").join(merged, "user_id", "left").join(moved, "user_id", "left").fillna(0, ["moved"])
    return conform(out.withColumn("kept_user_id", F.coalesce("kept_user_id", "user_id")), "user_id bigint, kept_user_id bigint, moved bigint")
