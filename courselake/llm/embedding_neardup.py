"""Near-duplicate embeddings by an epsilon grid order join.

Vectors on the unit sphere are laid out in the order of grid cells on their leading principal axes,
the cells as wide as the largest distance that still counts as a link. The order is cut into blocks.
Blocks whose bounding boxes lie further apart than one cell are never compared; the others are
joined by halving their intervals, again skipping parts that are provably too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged
from courselake.llm.components import connected_components

BLOCK = 512
_LEAF = 64
#: A block meets its own grid column and half of the neighbours; the other half meets it.
_NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, count: int, sample: int) -> dict[int, np.ndarray]:
    """Leading axes for each vector length, from at most ``sample`` vectors; any axes give right results."""
    chosen = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(sample).collect()
    by_size: dict[int, list] = {}
    for row in chosen:
        by_size.setdefault(len(row[0]), []).append(row[0])
    return {n: np.linalg.svd(_units(np.array(rows)), full_matrices=False)[2][:count].T for n, rows in by_size.items()}


def _grid(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    size = units.shape[1]
    return units @ axes.get(size, np.eye(size)[:, :4])


def _join(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, width: float, cosine: float,
          links: np.ndarray) -> None:
    """Mark links between two intervals, halving them until they are small or provably apart."""
    gap = np.maximum(0, np.maximum(at_a.min(0) - at_b.max(0), at_b.min(0) - at_a.max(0)))
    if gap @ gap > width * width:
        return
    if len(a) <= _LEAF and len(b) <= _LEAF:
        links |= a @ b.T >= cosine
        return
    if len(a) >= len(b):
        half = len(a) // 2
        _join(a[:half], b, at_a[:half], at_b, width, cosine, links[:half])
        _join(a[half:], b, at_a[half:], at_b, width, cosine, links[half:])
    else:
        half = len(b) // 2
        _join(a, b[:half], at_a, at_b[:half], width, cosine, links[:, :half])
        _join(a, b[half:], at_a, at_b[half:], width, cosine, links[:, half:])


def _lowest(links: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node that each row and column reaches inside one pair of blocks."""
    top = np.iinfo(np.int64).max
    low_a, low_b = nodes_a.copy(), nodes_b.copy()
    while True:
        new_b = np.minimum(low_b, np.where(links, low_a[:, None], top).min(0))
        new_a = np.minimum(low_a, np.where(links, new_b[None, :], top).min(1))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return low_a, low_b
        low_a, low_b = new_a, new_b


def _blocks(vectors: DataFrame, axes: dict[int, np.ndarray], width: float) -> DataFrame:
    """Blocks of neighbouring vectors in grid order: one label, vector length and grid column each."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = []
            for vector in batch.column(3):
                at = _grid(_units(np.array([vector.as_py()], np.float64)), axes)[0]
                cells.append(np.floor(at / width).astype(np.int32).tolist() + [0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            kind = batch.schema.field("label").type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = row[0], len(row[3]), row[4][:2]
                if held and (len(held) == BLOCK or key != held[0][0]):
                    yield block(held, kind)
                    held = []
                held.append((key, row))
        if held:
            yield block(held, kind)

    def block(held: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        (label, size, (x, y)), rows = held[0][0], [h[1] for h in held]
        matrix = np.array([r[3] for r in rows], np.float64)
        at = _grid(_units(matrix), axes)
        return pa.RecordBatch.from_pylist([{
            "block": rows[0][1], "label": label, "size": size, "x": x, "y": y, "low": at.min(0).tolist(),
            "high": at.max(0).tolist(), "nodes": [r[1] for r in rows], "copies": [r[2] for r in rows],
            "matrix": matrix.tobytes()}], pa.schema([
                ("block", pa.int64()), ("label", kind), *((c, pa.int32()) for c in ("size", "x", "y")),
                *((c, pa.list_(pa.float64())) for c in ("low", "high")), *((c, pa.list_(pa.int64())) for c in ("nodes", "copies")),
                ("matrix", pa.binary())]))

    kind = vectors.schema["label"].dataType.simpleString()
    placed = vectors.select("label", "node", "copies", "embedding").mapInArrow(
        place, f"label {kind}, node long, copies long, embedding array<double>, cell array<int>")
    order = ["label", F.size("embedding"), "cell", "node"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, f"block long, label {kind}, size int, x int, y int, low array<double>, high array<double>, "
             "nodes array<long>, copies array<long>, matrix binary")


def embedding_links(vectors: DataFrame, cosine: float, axes_count: int = 6, sample: int = 5000) -> DataFrame:
    """For every distinct vector and pair of blocks with links: ``node``, ``links`` (copies counted) and ``low``.

    ``low`` is a node that the vector reaches through links inside that pair. There are at most as
    many rows as vectors in the blocks compared, however many links these have among them.
    """
    width = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    axes = principal_axes(vectors, axes_count, sample)
    blocks = staged(_blocks(vectors, axes, width), "blocks")
    boxes = blocks.select("block", "label", "size", "x", "y", "low", "high")
    left = boxes.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"), "label", "size",
                        F.inline(F.array(*(F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y"),
                                                    F.lit(dx == dy == 0).alias("same")) for dx, dy in _NEIGHBOURS))))
    gaps = F.zip_with(F.arrays_zip("low_a", "high_a"), F.arrays_zip("low", "high"), lambda p, q: F.greatest(
        F.lit(0.0), p["low_a"] - q["high"], q["low"] - p["high_a"]))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = left.join(boxes, ["label", "size", "x", "y"]).where(
        (~F.col("same") | (F.col("a") <= F.col("block"))) & (apart <= width * width)).select("a", F.col("block").alias("b"))

    def content(end: str) -> DataFrame:
        return blocks.select(F.col("block").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("nodes", "copies", "matrix")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
                nodes, copies, units = [], [], []
                for end in "ab":
                    nodes.append(row[f"nodes_{end}"].values.to_numpy())
                    copies.append(row[f"copies_{end}"].values.to_numpy())
                    units.append(_units(np.frombuffer(row[f"matrix_{end}"].as_py()).reshape(len(nodes[-1]), -1)))
                links = np.zeros((len(nodes[0]), len(nodes[1])), bool)
                _join(*units, *(_grid(u, axes) for u in units), width, cosine, links)
                own = row["a"] == row["b"]
                if own:
                    np.fill_diagonal(links, False)
                if not links.any():
                    continue
                lows = _lowest(links, *nodes)
                for end, counts in enumerate((links @ copies[1], copies[0] @ links)[:1 if own else 2]):
                    hit = counts > 0
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[end][hit]), pa.array(counts[hit]), pa.array(lows[end][hit])],
                                                     ["node", "links", "low"])

    return pairs.join(content("a"), "a").join(content("b"), "b").mapInArrow(compare, "node long, links long, low long")


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors of equal label link when their cosine is at least ``cosine``. Vectors that are null, zero
    or hold null or non-finite numbers, and those without a label, link with nothing. Equal vectors
    are compared once and counted as often as they occur. Lengths may differ; only equal ones compare.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"), vectors[label_col].alias("label"),
                          vectors[vector_col].cast("array<double>").alias("embedding"))
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(sound, F.col("embedding")))
    distinct = staged(rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    found = staged(embedding_links(distinct, cosine), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "low")
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "node").alias("component"))
    joined = rows.join(known, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding at a cosine of 0.98."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))
