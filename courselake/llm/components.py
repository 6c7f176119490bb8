"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.common import staged


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node that has a link.

    ``links`` holds undirected links between long ids; repeats, self-links and either direction are
    fine, rows with a null end are ignored. Each step hangs the neighbours of a node below its
    smallest neighbour, so the number of links never grows and the depth halves, until every
    component is a star around its smallest node. All counting is done by map-side combined
    aggregates, so a node with very many links needs no task of its own.
    """
    pairs = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b"))
    edges = staged(_oriented(pairs).distinct(), "links")
    while not _all_stars(edges):
        edges = staged(_small_star(_large_star(edges)).distinct(), "links")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _all_stars(edges: DataFrame) -> bool:
    """Whether no node hangs below two others, or below one while others hang below it."""
    ends = F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
                            F.struct(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below"))))
    nodes = edges.select(ends).groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above > 1 or above = 1 and below = 1").count() == 0


def _oriented(pairs: DataFrame) -> DataFrame:
    """Links as (u, v) with u > v."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))


def _small_star(pairs: DataFrame) -> DataFrame:
    edges = _oriented(pairs).distinct()
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(lowest.select(F.col("u").alias("a"), F.col("low").alias("b"))))
