"""Edge cases of the numbering helpers."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from courselake.functions.ranking import global_position, next_ids, top_n


def test_next_ids_start_after_the_largest_existing_id(spark):
    rows = spark.createDataFrame([(30,), (10,), (20,)], "k long")
    empty = spark.createDataFrame([], "id long")
    got = sorted((r.k, r.id) for r in next_ids(rows, ["k"], empty, "id").collect())
    assert got == [(10, 1), (20, 2), (30, 3)]
    existing = spark.createDataFrame([(7,), (41,)], "id long")
    got = sorted((r.k, r.id) for r in next_ids(rows, ["k"], existing, "id").collect())
    assert got == [(10, 42), (20, 43), (30, 44)]


def test_positions_with_more_partitions_than_rows(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 1)], "s string, k long")
    got = sorted((r.position, r.s) for r in global_position(rows, ["s", "k"], partitions=16).collect())
    assert got == [(1, "a"), (2, "b")]
    assert global_position(rows.limit(0), ["s"]).count() == 0


def test_top_n_with_fewer_rows_than_n(spark):
    rows = spark.createDataFrame([(1, 5), (2, 5), (3, 9)], "id long, v long")
    got = [(r.rank, r.id) for r in top_n(rows, [F.desc("v"), "id"], 8).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1), (3, 2)]


def test_positions_of_a_large_stored_table_have_no_gaps(spark, scratch):
    rows = 300_000
    stored = os.path.join(scratch, "people")
    spark.range(rows).select(F.xxhash64("id").alias("name"), "id", F.repeat(F.lit("x"), 20).alias("other")).write.parquet(stored)
    placed = os.path.join(scratch, "placed")
    global_position(spark.read.parquet(stored), ["name", "id"], partitions=13).write.parquet(placed)
    got = spark.read.parquet(placed)
    assert got.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first() == (rows, 1, rows)
    before = F.lag("name").over(Window.orderBy("position"))
    assert got.select("name", before.alias("before")).where("before > name").count() == 0
