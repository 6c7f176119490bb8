"""Whitening of embeddings along their leading principal components.

Spark sums the covariance over all distinct vectors; its size depends on the vectors' length only. The
components come from ``spectrum`` and every vector is projected onto them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged
from courselake.llm.spectrum import leading_eigenpairs


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length in a batch."""
    lists = batch.column(column)
    lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    starts = np.concatenate([[0], lengths.cumsum()])[:-1]
    for length in np.unique(lengths):
        rows = np.nonzero(lengths == length)[0]
        yield rows, values[starts[rows, None] + np.arange(length)]


class Centre:
    """Number and sums of the distinct vectors of one length; centres others exactly."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, np.int64)

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, in whole numbers."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x) / self.n


def _covariances(vectors: DataFrame, centres: dict[int, Centre], view: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance of ``view(length, centred vectors)`` for each length of vectors.

    Every task sends one row for each row of a matrix, and these are summed row by row.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch, 0):
                seen = view(x.shape[1], centres[x.shape[1]].centred(x))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + seen.T @ seen
        for length, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                                              pa.array(total.tolist(), pa.list_(pa.float64()))], ["length", "line", "total"])

    def add(lines: pa.Table) -> pa.Table:
        total = np.array(lines.column("total").to_pylist()).sum(0)
        return lines.slice(0, 1).set_column(2, "total", pa.array([total.tolist()], pa.list_(pa.float64())))

    schema = "length int, line int, total array<double>"
    lines = vectors.mapInArrow(products, schema).groupBy("length", "line").applyInArrow(add, schema).orderBy("line").collect()
    return {length: np.array([r.total for r in lines if r.length == length]) / centres[length].n for length in {r.length for r in lines}}


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """Every vector on its leading principal components, each scaled to a variance of one.

    Entries are first rounded down to whole multiples of ``1 / steps``. Mean and covariance are taken
    over the distinct rounded vectors, so copies don't weigh more. Returns one row for each vector and
    component with variance: ``vec_id``, ``component`` (1 has the largest variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean, times ``n`` squared, as a whole number; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the measured covariance of the result is from the identity).

    Vectors that are null, empty or hold null or non-finite numbers are left out; repeated rows are all
    returned. Vectors of different lengths are whitened apart. Vectors that are all equal have no
    component and give no row.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[vector_col].cast("array<double>").alias("x"))
    rows = rows.where((F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))).withColumn(
        "x", F.transform("x", lambda v: F.floor(v * steps)))
    distinct = staged(rows.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.size("x").alias("length"), F.posexplode("x")).groupBy("length", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    centres = {length: Centre(next(r.n for r in sums if r.length == length), [r.total for r in sums if r.length == length])
               for length in {r.length for r in sums}}
    models = {}
    for length, covariance in _covariances(distinct, centres, lambda _, x: x).items():
        values, axes = leading_eigenpairs(covariance, components)
        kept = values > 1e-12 * np.trace(covariance)
        axes = axes[:, kept] * np.sign(axes[np.abs(axes).argmax(0), range(axes.shape[1])])[kept]
        if kept.any():
            models[length] = axes / np.sqrt(values[kept]), values[kept] / np.trace(covariance)
    seen = distinct.where(F.size("x").isin(list(models)))
    errors = {length: float(np.abs(found - np.eye(len(found))).max())
              for length, found in _covariances(seen, centres, lambda length, x: x @ models[length][0]).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, x in _by_length(batch, 1):
                (axes, shares), centre = models[x.shape[1]], centres[x.shape[1]]
                apart, count = centre.apart(x), len(shares)
                fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0 ** 63
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(found, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, centre.n)), pa.array(np.repeat((apart ** 2).sum(1), count), mask=np.repeat(~fits, count)),
                    pa.array((centre.centred(x) @ axes).ravel()), pa.array(np.tile(shares, len(x))),
                    pa.array(np.full(len(x) * count, errors[x.shape[1]]))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x").isin(list(models))).mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings whitened on four components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
