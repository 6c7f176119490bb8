"""Exactly-once enrollment inserts from a feed.

The target keeps one row per (student_id, course_id): the first by
enroll_date, then enrollment_id. Each micro-batch keeps its own first row
per pair and drops pairs already present in the target's earlier batches
(an anti-join on the table, so no key state grows in the stream). The
target is laid out by a hash bucket of the pair, and a micro-batch reads
only the buckets its own pairs fall in. A batch replayed after a failure
rewrites its own folder and sees the same earlier batches, so restarts and
re-delivered input add nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.exprs import conform
from courselake.plans import store
from courselake.session import run_dir
from courselake.sources.raw import RAW_SCHEMAS
from courselake.streaming.common import read_feed, run_to_end, stored_feed


def first_per_pair(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("student_id", "course_id")
            .agg(F.min(F.struct("enroll_date", "enrollment_id", "status")).alias("f"))
            .select("student_id", "course_id", "f.enrollment_id", "f.enroll_date", "f.status"))


def bucket_count(spark: SparkSession, out_dir: str, source_dir: str, glob: str, rows_per_bucket: int = 1_000_000) -> int:
    """Number of buckets of the target, fixed when it is created: one for every million rows then waiting, 8 at least."""
    path = os.path.join(out_dir, "_buckets")
    if not store.exists(spark, path):
        waiting = spark.read.schema(RAW_SCHEMAS["enrollments"]).option("pathGlobFilter", glob).parquet(source_dir).count()
        store.write_text(spark, path, str(max(8, -(-waiting // rows_per_bucket))))
    return int(store.read_text(spark, path))


def stream_enrollments(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Insert the feed into ``out_dir/target`` until drained; resumes from the checkpoint."""
    target = os.path.join(out_dir, "target")
    buckets = bucket_count(spark, out_dir, source_dir, glob or "enrollments*.parquet")
    feed = read_feed(spark, source_dir, "enrollments", glob, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = first_per_pair(batch).withColumn(
            "key_bucket", F.pmod(F.xxhash64("student_id", "course_id"), F.lit(buckets)).cast("int")).persist()
        fresh = keyed
        if store.exists(spark, target):
            # at most `buckets` small numbers: the partitions this batch can collide with
            touched = [r.key_bucket for r in keyed.select("key_bucket").distinct().collect()]
            earlier = (spark.read.parquet(target)
                       .filter((F.col("batch_id") < batch_id) & F.col("key_bucket").isin(touched)))
            fresh = fresh.join(earlier.select("student_id", "course_id", "key_bucket"),
                               ["student_id", "course_id", "key_bucket"], "left_anti")
        # one writer per bucket: a file per bucket and batch instead of one per task and bucket
        (fresh.repartition(buckets, "key_bucket").write.mode("overwrite").partitionBy("key_bucket")
         .parquet(os.path.join(target, f"batch_id={batch_id}")))
        keyed.unpersist()

    q = (feed.writeStream.foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "enrollments"))
         .trigger(availableNow=True).start())
    run_to_end(q)


def target_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out_dir, "target"))
    return conform(rows, "student_id bigint, course_id bigint, enrollment_id bigint, enroll_date timestamp_ntz, "
                         "status string")


def enrollment_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert every enrollment of ``data_dir`` through the feed and return the target table."""
    out_dir = out_dir or run_dir(spark, "enrollment-stream")
    stream_enrollments(spark, stored_feed(data_dir, "enrollments"), out_dir, glob="*")
    return target_rows(spark, out_dir)
