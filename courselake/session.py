"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skew-join splitting), UTC session time so that
# timestamp_ntz arithmetic never meets a zone, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courselake",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset and let spark-submit decide; size
    ``shuffle_partitions`` to the data (about 128-256 MB per shuffle partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints, stream state and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    the folder every executor can reach on a cluster. Only a local session
    without one gets a fresh temporary folder; a cluster session without one
    is an error, since executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="courselake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, a join sends a side to every task only if it was small when it was computed.

    Otherwise file sizes decide, and a small file can hold millions of ids.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before, own = spark.conf.get(planned), spark.conf.get(measured, None)
    spark.conf.set(measured, own or before)
    spark.conf.set(planned, "-1")
    try:
        yield
    finally:
        spark.conf.set(planned, before)
        if own:
            spark.conf.set(measured, own)
        else:
            spark.conf.unset(measured)


def run_concurrently(actions, workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads.

    Each action is its own Spark job; submitting several at once lets the
    scheduler fill executors that one small job would leave idle. Results
    are returned in order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
