"""SimHash near-duplicate detection by the generalised pigeonhole principle.

The 64 bits are cut into partitions, and partition i gets a threshold T_i such that the thresholds
sum to ``max_distance - partitions + 1``. Two fingerprints within ``max_distance`` bits then differ
by at most T_i bits in at least one partition, so probing every key within T_i flips finds every
link. How the bits are grouped and the thresholds are shared out changes only the cost.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.common import read_table, staged
from courselake.llm.components import connected_components
from courselake.llm.simhash_codes import fingerprints

#: Fingerprints from which bit correlations and candidate counts are estimated; results don't depend on it.
PLAN_SAMPLE = 4000


@dataclass(frozen=True)
class Partition:
    mask: int
    threshold: int

    def flips(self) -> list[int]:
        """Every change of at most ``threshold`` bits inside the partition, as XOR masks."""
        bits = [1 << b for b in range(64) if self.mask >> b & 1]
        return [sum(c) for k in range(self.threshold + 1) for c in combinations(bits, k)]


def plan_partitions(sample: np.ndarray, total: int, max_distance: int) -> list[Partition]:
    """The cheapest partitioning for ``total`` fingerprints that look like ``sample`` (uint64)."""
    sample = sample if len(sample) > 1 else np.arange(2, dtype=np.uint64)
    order = _correlated_order(sample)
    a, b = np.triu_indices(len(sample), 1) if len(sample) <= 1500 else np.random.default_rng(0).integers(
        0, len(sample), (2, 250_000), np.int32)
    differ = (sample[a] ^ sample[b])[a != b]
    pairs = total * (total - 1) / 2
    best: tuple[float, list[Partition]] | None = None
    for parts in range(1, max_distance + 2):
        masks = [int(sum(1 << int(bit) for bit in group)) for group in np.array_split(order, parts)]
        costs = []
        for mask in masks:
            distance = np.bitwise_count(differ & np.uint64(mask))
            costs.append({-1: 0.0} | {
                t: total * len(Partition(mask, t).flips()) + pairs * float(np.mean(distance <= t))
                for t in range(min(max_distance, 2) + 1)})
        found = _allocate(costs, max_distance - parts + 1)
        if found and (best is None or found[0] < best[0]):
            best = found[0], [Partition(m, t) for m, t in zip(masks, found[1]) if t >= 0]
    return best[1]


def _allocate(costs: list[dict[int, float]], budget: int) -> tuple[float, list[int]] | None:
    """Thresholds with the given sum and the least total cost, by dynamic programming over partitions."""
    states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in states.items():
            for t, more in options.items():
                if used + t not in reached or cost + more < reached[used + t][0]:
                    reached[used + t] = cost + more, [*chosen, t]
        states = reached
    return states.get(budget)


def _correlated_order(sample: np.ndarray) -> np.ndarray:
    """Bit numbers such that strongly correlated bits are neighbours."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(0)
    spread = np.sqrt((bits ** 2).sum(0)) + 1e-9
    likeness = np.abs(bits.T @ bits) / np.outer(spread, spread)
    order, left = [0], set(range(1, 64))
    while left:
        order.append(max(sorted(left), key=lambda k: likeness[order[-1], k]))
        left.remove(order[-1])
    return np.array(order)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def linked_codes(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs of ``node`` values whose distinct ``code`` values differ in at most ``max_distance`` bits."""
    sample = [r[0] for r in codes.select("code").orderBy(F.xxhash64("code")).limit(PLAN_SAMPLE).collect()]
    plan = plan_partitions(np.array(sample, np.int64).view(np.uint64), codes.count(), max_distance)

    def keyed(flips_of) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"),
                         F.col("code").bitwiseAND(F.lit(_signed(p.mask))).bitwiseXOR(F.lit(_signed(flip))).alias("key"))
                for i, p in enumerate(plan) for flip in flips_of(p)]
        return codes.select("code", "node", F.inline(F.array(*keys)))

    probe, index = keyed(Partition.flips).alias("p"), keyed(lambda p: [0]).alias("i")
    near = F.bit_count(F.col("p.code").bitwiseXOR(F.col("i.code"))) <= max_distance
    return probe.join(index, (F.col("p.part") == F.col("i.part")) & (F.col("p.key") == F.col("i.key"))
                      & (F.col("p.code") < F.col("i.code")) & near).select(
        F.col("p.node").alias("a"), F.col("i.node").alias("b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents belong together when a chain of fingerprints leads from one to the other, each step
    changing at most ``max_distance`` bits; ``component_id`` is the smallest id reachable. Equal
    fingerprints collapse before linking, so groups of copies cost one row. Null and blank texts
    have fingerprint zero and link like any other; a group whose ids are all null has a null
    component. An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Fingerprints are linked, not ids, so documents without an id connect others as well.
    codes = staged(prints.groupBy("code").agg(F.min("doc_id").alias("lowest")).withColumn("node", F.col("code")), "codes")
    found = connected_components(linked_codes(codes, max_distance), "a", "b")
    known = codes.join(found, "node", "left").select("code", "lowest", F.coalesce("component", "node").alias("component"))
    named = known.join(known.groupBy("component").agg(F.min("lowest").alias("component_id")), "component").select("code", "component_id")
    return prints.join(named, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
