"""Publishing changed tables as one consistent snapshot.

A job computes its new tables as DataFrames first (a dry run changes
nothing). Publishing writes every table of the change into a new version
folder and then adds one small pointer file naming the version of every
table; readers follow the newest pointer, so they see either all tables of
a change or none. A pointer is written under a temporary name and renamed
to a name that does not exist yet, and nothing is ever overwritten or
deleted, so a publish that dies half-way leaves the previous state intact.
Paths go through Hadoop's FileSystem API, so the same code works on local
disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from courselake.session import run_concurrently

POINTER = "_CURRENT-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else line.strip()
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: dict | None = None) -> str:
    """Write ``tables`` as a new version under ``root`` and point readers at it.

    Tables of the previous version that the change does not touch are
    carried over by reference (the pointer lists the version of each table).
    Returns the new version name.
    """
    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

    def write(name: str, df: DataFrame) -> None:
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{root}/v={version}/{name}")

    run_concurrently([lambda item=item: write(*item) for item in tables.items()])
    while True:
        # The state to build on and the pointer's number are taken only now, so a change that was
        # published while the tables were being written stays visible.
        number, merged = _newest(spark, root)
        merged |= {name: version for name in tables}
        tmp = f"{root}/_pointer-{version}.tmp"
        write_text(spark, tmp, ";".join(f"{k}={v}" for k, v in sorted(merged.items())))
        fs, src = _fs(spark, tmp)
        _, dst = _fs(spark, f"{root}/{POINTER}{number + 1:012d}")
        if not fs.exists(dst) and fs.rename(src, dst):
            return version
        if not fs.exists(dst):
            raise RuntimeError(f"could not publish version {version} under {root}")


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest pointer under ``root`` and the table versions that it names."""
    fs, p = _fs(spark, root)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.getPath().getName().startswith(POINTER)) if fs.exists(p) else []
    if not names:
        return 0, {}
    text = read_text(spark, f"{root}/{names[-1]}")
    return int(names[-1].removeprefix(POINTER)), dict(item.split("=", 1) for item in (text or "").split(";") if item)


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> version of the newest pointer under ``root`` (empty when nothing is published)."""
    return _newest(spark, root)[1]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current published version of one table."""
    version = current_versions(spark, root)[name]
    return spark.read.parquet(f"{root}/v={version}/{name}")
