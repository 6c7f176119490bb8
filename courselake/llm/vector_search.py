"""Approximate nearest neighbours through learned partitions.

A small router, fitted on a sample (see ``partition_router``), deals every vector to a partition. It
sends each query to the partitions that most likely hold its neighbours, and the vectors there are
ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged
from courselake.llm.partition_router import Router, fit_router

#: Vectors of a partition that one task reads, and queries that it holds.
BLOCK, QUERIES = 1 << 20, 8192


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _routers(points: DataFrame, sample: int, k: int, recall: float, parts: int) -> dict[int, Router]:
    """A router for each length of vectors, fitted on at most ``sample`` distinct vectors in all."""
    by_length: dict[int, list] = {r.length: [] for r in points.select("length").distinct().collect()}
    chosen = points.where("copy = 1").orderBy(F.xxhash64("vector"), "id").limit(sample).select("vector").toArrow()
    for vector in chosen.column("vector").to_pylist():
        by_length[len(vector)].append(vector)
    routers = {}
    for length, vectors in by_length.items():
        # A power of two, and enough vectors in each to hold a search's results several times.
        count = 1 << max(0, min(len(vectors) // (8 * k), parts).bit_length() - 1)
        routers[length] = fit_router(np.array(vectors, np.float64).reshape(-1, length), count, k, recall)
    return routers


def _dealt(vectors: DataFrame, routers: dict[int, Router], held: dict[tuple[int, int], int] | None = None, k: int = 0) -> DataFrame:
    """``vectors`` with ``part``: the likeliest partition; with ``held`` (vectors in each), one row for each to be searched.

    A search visits more partitions where the likeliest hold too few vectors for ``k`` results.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                rows = batch.take(pa.array(np.nonzero(lengths == length)[0]))
                router = routers[int(length)]
                scores = router.scores(_matrix(rows.column(1)))
                if held is None:
                    at, part = np.arange(len(scores)), scores.argmax(1)
                else:
                    order = np.argsort(-scores, 1, kind="stable")
                    counts = np.array([held.get((int(length), p), 0) for p in range(router.parts)])
                    before = counts[order].cumsum(1) - counts[order]
                    at, place = np.nonzero((np.arange(router.parts) < router.visits) | (before <= k))
                    part = order[at, place]
                yield pa.RecordBatch.from_arrays([*rows.take(pa.array(at)).columns, pa.array(part.astype(np.int32))],
                                                 ["id", "vector", "length", "part"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "vector", "length").mapInArrow(deal, f"id long, vector {kind}, length int, part int")


class Search:
    """Some queries and the ``k`` nearest points that each has met so far."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.row, self.point, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, points: np.ndarray, ids: np.ndarray) -> None:
        """Rank more points; each point must come once, and a query doesn't meet itself."""
        size = np.abs(points).sum(1).max()
        rows, columns, scores = [self.row], [self.point], [self.score]
        for i in range(0, len(self.queries), 256):
            some = self.queries[i:i + 256]
            products = some @ points.T
            own = self.ids[i:i + 256, None] == ids
            products[own] = -np.inf
            least = np.partition(products, -self.k, 1)[:, -self.k, None] if len(ids) > self.k else -np.inf
            # The fast product may differ in the last digits, so whatever comes close is computed again.
            row, column = np.nonzero((products >= least - 1e-12 * size * np.abs(some).max(1, keepdims=True)) & ~own)
            rows.append(row + i)
            columns.append(ids[column])
            scores.extend((some[row[j:j + 65536]] * points[column[j:j + 65536]]).sum(1) for j in range(0, len(row), 65536))
        row, point, score = map(np.concatenate, (rows, columns, scores))
        order = np.lexsort((point, -score, row))
        row = row[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        self.row, self.point, self.score = row[first], point[order][first], score[order][first]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.row]), pa.array(self.point), pa.array(self.score)],
                                          ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 20, k: int = 20,
                    recall: float = 0.95, sample: int = 8192, parts: int = 32) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest found for each query.

    Queries are the rows whose id is divisible by ``every``; all other rows are candidates, the query
    itself isn't. Nearness is the inner product in double precision, ties go to the smaller id. A
    search visits as many of the ``parts`` partitions as held-out vectors of the ``sample`` needed for
    ``recall``; every vector is indexed.

    Vectors that are null, empty, zero or hold null or non-finite numbers take no part, nor do rows
    without an id. Of rows that repeat an id, one vector counts. Only vectors of equal length are
    compared. Of equal vectors only the ``k + 1`` smallest ids can be among the results, so no more are
    indexed, however many copies there are.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0))

    def once(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))

    copies = Window.partitionBy("vector").orderBy("id")
    points = staged(once(rows).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "points")
    routers = _routers(points, sample, k, recall, parts)
    dealt = _dealt(points, routers)
    held = {(r.length, r.part): r.n for r in dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).collect()}
    queries = staged(_dealt(once(rows.where(F.col("id") % every == 0)).where(F.col("length").isin(list(routers))), routers, held, k), "queries")
    asked = {(r.length, r.part): r.n for r in queries.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).collect()}

    # Large partitions are split into blocks, and many queries to one into groups. A row for each partition.
    spark = vectors.sparkSession
    shares = F.broadcast(spark.createDataFrame(
        [(*key, -(-n // BLOCK), -(-asked[key] // QUERIES)) for key, n in held.items() if key in asked],
        "length int, part int, blocks int, groups int"))

    def spread(df: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        """Each row in one share of its own kind, once for every share of the other kind."""
        df = df.join(shares, ["length", "part"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        block, group = ("other", "own") if query else ("own", "other")
        return df.select("length", "part", F.col(block).alias("block"), F.col(group).alias("group"), F.lit(not query).alias("point"), "id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted: a group of queries, then the points of a block; only the queries are held."""
        key, held, search = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).cast(pa.int32()).to_numpy(zero_copy_only=False) for i in range(5)], 1)
            starts = np.concatenate([[0], np.nonzero((keys[1:] != keys[:-1]).any(1))[0] + 1, [len(keys)]])
            for start, stop in zip(starts[:-1], starts[1:]):
                if stop == start:
                    continue
                if key != (own := tuple(keys[start, :4])):
                    if search:
                        yield search.result()
                    key, held, search = own, [], None
                found = _matrix(batch.column(6).slice(start, stop - start)), batch.column(5).slice(start, stop - start).to_numpy()
                if not keys[start, 4]:
                    held.append(found)
                elif held:
                    search = search or Search(*map(np.concatenate, zip(*held)), k)
                    search.meet(*found)
        if search:
            yield search.result()

    both = spread(dealt, "blocks", "groups", False).unionByName(spread(queries, "groups", "blocks", True))
    place = ["length", "part", "block", "group"]
    found = both.repartition(*place).sortWithinPartitions(*place, "point").mapInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
