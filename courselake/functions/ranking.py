"""Positions 1..N over a whole table without a single-partition window.

``Window.orderBy`` without a partition pulls every row into one task. Here
the rows are range-partitioned on the order keys, numbered inside each
partition, and shifted by the sizes of the earlier partitions; the only
thing combined across partitions is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.session import run_dir


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, configured)


def global_position(df: DataFrame, order: list[Column | str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position (bigint) of each row in ``order``.

    ``order`` must make rows unique (end it with a key) so positions have
    no ties. Sort directions in ``order`` are honoured. The rows are
    range-partitioned, numbered inside each partition with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low 33) and written once to the shared work folder.
    Partition sizes and rows are then read from that one copy: range
    boundaries are sampled, so two plans over ``df`` could cut it differently.
    """
    n = partitions or _partitions(df)
    path = run_dir(df.sparkSession, "positions")
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_row", 33).cast("int"))
                .withColumn("_local", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_row"))
    numbered.write.parquet(path)
    numbered = df.sparkSession.read.schema(numbered.schema).parquet(path)
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_size"))
    # At most n rows: one per partition, so this window and broadcast are bounded.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset")


def next_ids(df: DataFrame, order: list[Column | str], existing: DataFrame, id_col: str,
             name: str | None = None) -> DataFrame:
    """Add new ids = largest ``id_col`` of ``existing`` + position of the row in ``order``."""
    base = existing.agg(F.max(id_col)).first()[0] or 0
    name = name or id_col
    return global_position(df, order, "_n").withColumn(name, (F.lit(base) + F.col("_n")).cast("bigint")).drop("_n")


def top_n(df: DataFrame, order: list[Column | str], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``name`` = 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n and one merge of at
    most n rows per partition; the numbering window then sees only n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
