"""Forum threads, replies and reply-chain depth.

Threads are not stored on their own: each post carries its thread's
fields, and a thread is described by its earliest post.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform
from courselake.session import shared_dir
from courselake.sources.raw import as_tables


def threads_frame(t) -> DataFrame:
    """One row per thread_id: fields of its earliest post (created_at, then post_id) and post count."""
    first = F.min(F.struct("created_at", "post_id", "course_id", "thread_title", "thread_created_by"))
    return (t.forum_posts.groupBy("thread_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("post_count"))
            .select("thread_id", F.col("f.course_id").alias("course_id"), F.col("f.thread_title").alias("title"),
                    F.col("f.created_at").alias("created_at"),
                    F.col("f.thread_created_by").alias("thread_created_by"), "post_count"))


def forum_threads(src, data_dir=None) -> DataFrame:
    """Every thread with its creator's name and number of posts."""
    t = as_tables(src, data_dir)
    creators = t.users.select(F.col("user_id").alias("thread_created_by"), F.col("full_name").alias("created_by"))
    out = threads_frame(t).join(creators, "thread_created_by")
    return conform(out, "thread_id bigint, course_id bigint, title string, created_at timestamp_ntz, "
                        "created_by string, post_count bigint")


def post_replies(src, data_dir=None) -> DataFrame:
    """Every post with author name and role, and the author of the post it replies to."""
    t = as_tables(src, data_dir)
    users = t.users.select("user_id", F.col("full_name").alias("author"), F.col("role").alias("author_role"))
    parent = (t.forum_posts.select(F.col("post_id").alias("parent_post_id"), F.col("user_id").alias("parent_user"))
              .join(t.users.select(F.col("user_id").alias("parent_user"), F.col("full_name").alias("parent_author")),
                    "parent_user")
              .drop("parent_user"))
    out = (t.forum_posts.select("post_id", "thread_id", "content", "parent_post_id", "created_at", "user_id")
           .join(users, "user_id")
           .join(parent, "parent_post_id", "left"))
    return conform(out, "post_id bigint, thread_id bigint, content string, parent_post_id bigint, "
                        "created_at timestamp_ntz, author string, author_role string, parent_author string")


def post_thread_depth(src, data_dir=None, checkpoint_every: int = 2) -> DataFrame:
    """Depth and root of every post, following parent links; broken chains flagged.

    Pointer jumping: each post keeps the farthest ancestor found so far and
    the number of links to it; every round replaces that ancestor by the
    ancestor's own farthest one, doubling the distance covered. A chain of
    length L resolves in about log2(L) rounds of one join each. A chain that
    meets a missing post is broken; one still open after the rounds needed
    for the longest possible chain (the number of posts) runs in a cycle
    and is broken too. Lineage is cut with reliable checkpoints.
    """
    t = as_tables(src, data_dir)
    spark = t.spark
    shared_dir(spark)
    posts = t.forum_posts.select("post_id", "thread_id", "parent_post_id")
    state = posts.select(
        "post_id", "thread_id",
        F.coalesce("parent_post_id", "post_id").alias("anc"),
        F.when(F.col("parent_post_id").isNull(), 0).otherwise(1).cast("bigint").alias("d"),
        F.col("parent_post_id").isNull().alias("done"),
        F.lit(False).alias("broken"))
    total = posts.count()
    max_rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    state = state.checkpoint()
    for i in range(max_rounds):
        open_rows = state.filter(~F.col("done") & ~F.col("broken"))
        if open_rows.isEmpty():
            break
        closed = state.filter(F.col("done") | F.col("broken"))
        o = state.select(F.col("post_id").alias("anc"), F.col("anc").alias("o_anc"), F.col("d").alias("o_d"),
                         F.col("done").alias("o_done"), F.col("broken").alias("o_broken"))
        stepped = open_rows.join(o, "anc", "left").select(
            "post_id", "thread_id",
            F.coalesce("o_anc", "anc").alias("anc"),
            (F.col("d") + F.coalesce("o_d", F.lit(0))).alias("d"),
            F.coalesce("o_done", F.lit(False)).alias("done"),
            (F.col("o_anc").isNull() | F.coalesce("o_broken", F.lit(False))).alias("broken"))
        state = closed.unionByName(stepped)
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    out = state.select(
        "post_id", "thread_id",
        F.when(F.col("done") & ~F.col("broken"), F.col("anc")).alias("root_post_id"),
        F.when(F.col("done") & ~F.col("broken"), F.col("d")).alias("depth"),
        (~F.col("done") | F.col("broken")).alias("broken"))
    return conform(out, "post_id bigint, thread_id bigint, root_post_id bigint, depth int, broken boolean")
