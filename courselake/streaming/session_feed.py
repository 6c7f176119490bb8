"""User sessions from the log feed, split where a user pauses.

Spark's session windows keep every open session in the stream's state, across micro-batches and
restarts, and hand it over once it can't grow any more: when the event times seen have moved on by more
than the pause and the lateness allowed. At the end of the feed a closing mark moves the event time past
every session, so the remaining ones come out as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, utc_instant, whole_seconds_between
from courselake.plans.store import exists
from courselake.session import run_dir
from courselake.sources.raw import RAW_SCHEMAS
from courselake.streaming.common import batch_writer, read_feed, run_to_end, stored_feed
from courselake.streaming.log_feed import LATENESS, is_late

#: Event time of the closing mark, later than any row's.
_END = "9000-01-01 00:00:00"
SESSION_COLUMNS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, actions bigint, length_sec bigint"


def _closing_marks(spark: SparkSession, out_dir: str, close: bool) -> DataFrame:
    """A feed that is empty until the stream is closed; then it holds one row with the latest event time."""
    folder = os.path.join(out_dir, "_closing")
    rows = [(0, 0, "", "", None, None, None)] if close else []
    if not exists(spark, folder) or close:
        marks = spark.createDataFrame(rows, "log_id long, user_id long, session_id string, action_type string, entity_type string, "
                                            "entity_id long, duration_sec int")
        for column in ("created_at", "received_at"):
            marks = marks.withColumn(column, F.lit(_END).cast("timestamp_ntz"))
        marks.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(RAW_SCHEMAS["interaction_logs"]).parquet(folder)


def stream_sessions(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                    gap_minutes: int = 30, close: bool = False) -> None:
    """Read what the feed holds and write every session that has ended to ``out_dir/sessions``, each once.

    Files must arrive in the order of ``received_at``. Rows that arrived more than an hour after their
    event are late and go to ``out_dir/late_logs`` instead; rows without a user count nowhere. Running
    again resumes open sessions from the checkpoint. ``close`` ends the feed for good and writes the
    sessions still open.
    """
    feed = read_feed(spark, source_dir, "interaction_logs", glob, max_files_per_trigger)
    on_time = feed.where("user_id is not null").where(~is_late()).unionByName(_closing_marks(spark, out_dir, close))
    seen = (on_time.select("log_id", "user_id", "created_at", utc_instant("created_at").alias("at"))
            .withWatermark("at", LATENESS).dropDuplicatesWithinWatermark(["log_id"]).where(F.col("at") < F.lit(_END).cast("timestamp")))
    # Windows that touch are merged, so a pause of exactly the gap continues a session.
    sessions = seen.groupBy("user_id", F.session_window("at", f"{gap_minutes} minutes")).agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("actions"))
    late = (feed.where(is_late()).withColumn("at", utc_instant("received_at")).withWatermark("at", LATENESS)
            .dropDuplicatesWithinWatermark(["log_id"]).drop("at"))
    # Rows of one user are merged into sessions before they are shuffled.
    merging = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "true")
    try:
        queries = [df.writeStream.foreachBatch(batch_writer(os.path.join(out_dir, name)))
                   .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name)).trigger(availableNow=True).start()
                   for name, df in (("sessions", sessions.drop("session_window")), ("late_logs", late))]
    finally:
        spark.conf.set(merging, before)
    for query in queries:
        run_to_end(query)


def session_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions written so far."""
    rows = spark.read.parquet(os.path.join(out_dir, "sessions"))
    return conform(rows.withColumn("length_sec", whole_seconds_between("session_start", "session_end")), SESSION_COLUMNS)


def session_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions of the whole log feed of ``data_dir``."""
    out_dir = out_dir or run_dir(spark, "sessions")
    stream_sessions(spark, stored_feed(data_dir, "interaction_logs"), out_dir, glob="*", close=True)
    return session_rows(spark, out_dir)
