"""Shared pieces of the streaming jobs: sources, batch-keyed sinks, run helpers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courselake.sources.raw import RAW_SCHEMAS, table_path


def read_feed(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file feed of one raw table, with its declared schema.

    ``source_dir`` is the folder files land in; ``glob`` picks this table's
    files in it (by default ``<table>*.parquet``). Files are taken in
    arrival order, ``max_files_per_trigger`` at a time.
    """
    reader = (spark.readStream.schema(RAW_SCHEMAS[table])
              .option("pathGlobFilter", glob or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stored_feed(data_dir: str, table: str) -> str:
    """Source path that streams a whole stored table, be it one file or a folder of files; goes with the glob ``*``.

    The name is put as a pattern, since a stream takes a single file only from a pattern.
    """
    folder, name = os.path.split(table_path(data_dir, table))
    return os.path.join(folder, f"{{{name}}}")


def batch_writer(path: str, partition_by: tuple[str, ...] = ()):
    """foreachBatch body writing each micro-batch to ``path/batch_id=N``.

    A batch that runs again after a failure overwrites its own folder, so
    the output holds every batch exactly once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

