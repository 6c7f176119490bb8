"""Validating and routing streamed submissions, one micro-batch at a time.

Each micro-batch is joined to the static assignments and to the static
(student, course) pairs with an Active or Completed enrollment; accepted
rows get lateness and status derived from the deadline and late policy.
Accepted and refused rows go to two tables; each micro-batch writes its
own folder in both, so a replayed batch replaces its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, is_value
from courselake.operators.progress import access_pairs
from courselake.session import run_dir
from courselake.sources.raw import Tables
from courselake.streaming.common import read_feed, run_to_end, stored_feed


def static_lookups(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The static sides of the join: assignment terms and (student, course) pairs with access."""
    a = t.assignments.select("assignment_id", "course_id", "deadline", "late_policy", F.lit(True).alias("_known"))
    access = access_pairs(t).withColumn("_access", F.lit(True))
    return a, access


def route_submissions(batch: DataFrame, t: Tables, lookups: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Outcome, derived lateness and status of each submission in ``batch``."""
    a, access = lookups or static_lookups(t)
    r = (batch.select("submission_id", "assignment_id", "student_id", "submitted_at")
         .join(a, "assignment_id", "left").join(access, ["student_id", "course_id"], "left"))
    outcome = (F.when(F.col("_known").isNull(), "unknown_assignment")
               .when(F.col("_access").isNull(), "not_enrolled").otherwise("accepted"))
    late = F.col("submitted_at") > F.col("deadline")
    ok = outcome == "accepted"
    return r.select("submission_id", "assignment_id", "student_id", "submitted_at", outcome.alias("outcome"),
                    F.when(ok, late).alias("is_late"),
                    F.when(ok, F.when(late & is_value("late_policy", "RejectLate"), "Rejected")
                           .otherwise("Submitted")).alias("status"))


def stream_submissions(spark: SparkSession, source_dir: str, t: Tables, out_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Route the submission feed until drained; resumes from ``out_dir``'s checkpoint."""
    feed = read_feed(spark, source_dir, "submissions", glob, max_files_per_trigger)
    # Computed once per run and kept for every micro-batch (recomputed from the tables if lost).
    lookups = tuple(df.persist() for df in static_lookups(t))

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = route_submissions(batch, t, lookups).persist()
        folder = f"batch_id={batch_id}"
        routed.filter(F.col("outcome") == "accepted").write.mode("overwrite").parquet(
            os.path.join(out_dir, "accepted", folder))
        routed.filter(F.col("outcome") != "accepted").write.mode("overwrite").parquet(
            os.path.join(out_dir, "refused", folder))
        routed.unpersist()

    q = (feed.writeStream.foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "submissions"))
         .trigger(availableNow=True).start())
    try:
        run_to_end(q)
    finally:
        for df in lookups:
            df.unpersist()


def routed_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = (spark.read.parquet(os.path.join(out_dir, "accepted"))
            .unionByName(spark.read.parquet(os.path.join(out_dir, "refused"))))
    return conform(rows, "submission_id bigint, outcome string, is_late boolean, status string")


def submission_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every submission of ``data_dir`` through the streaming validator."""
    out_dir = out_dir or run_dir(spark, "submission-stream")
    stream_submissions(spark, stored_feed(data_dir, "submissions"), Tables(spark, data_dir), out_dir, glob="*")
    return routed_result(spark, out_dir)
