"""Streaming jobs over the interaction-log feed.

* :func:`ingest_logs` stores on-time rows and late rows (arrived more than an hour after the event)
  in two tables partitioned by event date. A row counts as repeated only if its log id is stored
  already, so files may arrive in any order, late or twice, and no row is lost.
* :func:`stream_daily_usage` ingests the feed the same way and keeps sums and sketches of every
  micro-batch and day. They merge into each day's figures, so no log row is read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from courselake.functions.exprs import conform
from courselake.plans.store import exists
from courselake.session import run_concurrently, run_dir
from courselake.sources.raw import RAW_SCHEMAS
from courselake.streaming.common import read_feed, run_to_end, stored_feed

LATENESS = "1 hour"
#: Binary logarithm of the buckets of a distinct-count sketch: estimates are off by under one percent on average.
_SKETCH = 14
DAILY_COLUMNS = ("event_date date, actions bigint, total_duration_sec bigint, approx_active_users bigint, "
                 "approx_sessions bigint")


def is_late() -> F.Column:
    return F.col("received_at") > F.col("created_at") + F.expr(f"INTERVAL {LATENESS}")


def _stored(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """Rows stored under ``path``, of the given event dates only; none where nothing is stored yet."""
    schema = StructType([*RAW_SCHEMAS["interaction_logs"].fields, StructField("event_date", DateType()),
                         StructField("batch_id", LongType())])
    folders = [path] if dates is None else [os.path.join(path, f"event_date={d}") for d in dates]
    folders = [f for f in folders if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def ingest_logs(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                file_rows: int = 1_000_000, on_stored: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run the ingest until the feed is drained (available-now), resuming from ``out_dir``'s checkpoint.

    A copy of a row has the same event date, so each micro-batch looks its log ids up only among the
    stored rows of the dates that it touches. It writes to ``logs/event_date=D/batch_id=N`` and
    ``late_logs/event_date=D/batch_id=N``; one that runs again after a failure ignores and replaces
    its own folders, so every row lands exactly once. A date gets one file for every ``file_rows`` rows
    that the batch holds of it. ``on_stored`` gets the on-time rows that a batch added, and its number.
    """
    feed = (read_feed(spark, source_dir, "interaction_logs", glob, max_files_per_trigger)
            .withColumn("event_date", F.to_date("created_at")))

    def store_new(rows: DataFrame, path: str, batch_id: int, dates: dict, then: Callable | None = None) -> None:
        session = rows.sparkSession
        known = _stored(session, path, list(dates)).filter(F.col("batch_id") != batch_id).select("event_date", "log_id")
        files = F.coalesce(F.create_map(*(F.lit(x) for d, n in dates.items() if n > file_rows for x in (d, -(-n // file_rows))))[
            F.col("event_date")], F.lit(1)) if max(dates.values(), default=0) > file_rows else F.lit(1)
        fresh = rows.join(known, ["event_date", "log_id"], "left_anti").persist()
        try:
            (fresh.withColumn("batch_id", F.lit(batch_id)).repartition("event_date", F.pmod(F.xxhash64("log_id"), files))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(path))
            if then:
                then(fresh, batch_id)
        finally:
            fresh.unpersist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["log_id"]).persist()
        try:
            # One value per calendar day in the batch.
            dates = {r.event_date: r["count"] for r in rows.groupBy("event_date").count().collect()}
            run_concurrently([
                lambda: store_new(rows.filter(~is_late()), os.path.join(out_dir, "logs"), batch_id, dates, on_stored),
                lambda: store_new(rows.filter(is_late()), os.path.join(out_dir, "late_logs"), batch_id, dates)], workers=2)
        finally:
            rows.unpersist()

    q = (feed.writeStream.foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "ingest"))
         .trigger(availableNow=True).start())
    run_to_end(q)


def ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """(event_date, rows_written, rows_late) over the ingested tables, which hold every log id once."""
    written, late = (_stored(spark, os.path.join(out_dir, name)).groupBy("event_date").agg(F.count("log_id").alias(column))
                     for name, column in (("logs", "rows_written"), ("late_logs", "rows_late")))
    out = written.join(late, "event_date", "full").fillna(0, ["rows_written", "rows_late"])
    return conform(out, "event_date date, rows_written bigint, rows_late bigint")


def log_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the whole log feed of ``data_dir`` and summarise what was written per event date."""
    out_dir = out_dir or run_dir(spark, "log-ingest")
    ingest_logs(spark, stored_feed(data_dir, "interaction_logs"), out_dir, glob="*")
    return ingest_summary(spark, out_dir)


def stream_daily_usage(spark: SparkSession, source_dir: str, out_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Ingest the feed and write, for each micro-batch, one row of sums and sketches per day that it adds to.

    Nothing is written twice: rows of an earlier day that arrive later add a row of their own, also in
    a later run. A micro-batch that runs again after a failure replaces its own rows.
    """

    def summarise(rows: DataFrame, batch_id: int) -> None:
        (rows.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("actions"), F.coalesce(F.sum(F.col("duration_sec").cast("bigint")), F.lit(0)).alias("total_duration_sec"),
            F.hll_sketch_agg("user_id", _SKETCH).alias("users"), F.hll_sketch_agg("session_id", _SKETCH).alias("sessions"))
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "usage", f"batch_id={batch_id}")))

    ingest_logs(spark, source_dir, out_dir, glob, max_files_per_trigger, on_stored=summarise)


def daily_usage_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per day, merged from the rows of all micro-batches; the ``approx_`` columns are estimates."""
    path, schema = os.path.join(out_dir, "usage"), "event_date date, actions bigint, total_duration_sec bigint, users binary, sessions binary"
    parts = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    return conform(parts.groupBy("event_date").agg(
        F.sum("actions").alias("actions"), F.sum("total_duration_sec").alias("total_duration_sec"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_active_users"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions")), DAILY_COLUMNS)


def daily_usage_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day usage over the whole log feed of ``data_dir``."""
    out_dir = out_dir or run_dir(spark, "daily-usage")
    stream_daily_usage(spark, stored_feed(data_dir, "interaction_logs"), out_dir, glob="*")
    return daily_usage_result(spark, out_dir)
