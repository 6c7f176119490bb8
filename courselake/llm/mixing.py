"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies that all its documents take are allocated
first; what is left is a sample of documents in Pareto order, that is by random odds divided by
inclusion odds, taken until the source's remaining words are used up. The cut-off of each source is
found from histograms of the order, refined twice, so no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.functions.ranking import global_position
from courselake.llm.common import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
_BINS = 4096


def cyclic_weight(position: Column) -> Column:
    """Weights 1, 2, 3, repeating, by the source's position."""
    return F.pmod(position - 1, F.lit(3)) + 1


def source_targets(sized: DataFrame, weight=cyclic_weight, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    Targets share the total size by weight, stop at ``most`` times the source's size, and the
    excess goes to the others by weight until none is above. ``weight`` maps the source's position
    (by code point, null last) to its weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(global_position(sources, [F.col("source").isNull(), "source"]).select(
        "source", "source_size", weight(F.col("position")).cast("double").alias("weight")), "sources")
    level, before = 0.0, None
    while level != before:
        above = F.col("source_size") * most < F.lit(level) * F.col("weight")
        total, held, free = sources.agg(F.sum("source_size"), F.sum(F.when(above, F.col("source_size") * most)),
                                        F.sum(F.when(~above, F.col("weight")))).first()
        before, level = level, ((total or 0) - (held or 0)) / free if free else level
    return sources.select("source", "source_size", F.least(
        F.lit(level) * F.col("weight"), (F.col("source_size") * most).cast("double")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weight=cyclic_weight, preference: Column | None = None, seed: str = "mix") -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` of every document.

    ``size`` is the text's number of words (null: 0), ``copies`` how often the mix takes the
    document and ``taken`` the words that gives. ``preference`` (positive, default 1) multiplies a
    document's inclusion odds. The random numbers come from ``seed`` and the id, so reruns agree;
    rows that repeat an id are taken alike except at the cut-off. Null is a source of its own.
    """
    sized = staged(docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (preference if preference is not None else F.lit(1.0)).cast("double").alias("preference")), "sizes")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-12), F.lit(0)).cast("int")
    targets = staged(source_targets(sized, weight).withColumn("whole", whole).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")

    share = F.least(F.greatest(F.try_divide("rest", "source_size"), F.lit(1e-9)), F.lit(1 - 1e-9))
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 50)) + 0.5) / (1 << 50)
    pareto = (random / (1 - random)) / (share / (1 - share) * F.col("preference"))
    drawn = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # pareto / (1 + pareto) keeps the order and lies between 0 and 1.
    fine = (pareto / (1 + pareto) * (_BINS * _BINS)).cast("long")
    drawn = drawn.withColumn("order", pareto).withColumn("fine", F.least(fine, F.lit(_BINS * _BINS - 1)))
    drawn = drawn.withColumn("coarse", F.floor(F.col("fine") / _BINS))

    first = _crossing(drawn, "coarse", F.lit(0))
    drawn = _with_cut(drawn, first, "coarse")
    second = _crossing(drawn.where("coarse = coarse_cut"), "fine", F.col("coarse_before"))
    drawn = staged(_with_cut(drawn, second, "fine"), "drawn")
    # Only the rows of each source's cut-off bin are numbered: a 16-millionth of the order.
    running = Window.partitionBy("source").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = F.col("fine") == F.col("fine_cut")
    so_far = F.col("fine_before") + F.coalesce(F.sum("size").over(running), F.lit(0))
    rows = drawn.where(~edge | edge.isNull()).withColumn(
        "extra", F.coalesce(F.col("fine") < F.col("fine_cut"), F.lit(False)) | F.coalesce(
            F.col("coarse") < F.col("coarse_cut"), F.lit(False)))
    rows = rows.unionByName(drawn.where(edge).withColumn("extra", so_far + F.col("size") / 2 <= F.col("rest")))
    copies = F.col("whole") + (F.col("extra") & (F.col("rest") > 0)).cast("int")
    return rows.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def _crossing(rows: DataFrame, bin_col: str, start: Column) -> DataFrame:
    """For every source, the bin in which the running size passes the words it still needs."""
    bins = rows.groupBy("source", bin_col).agg(F.sum("size").alias("held"), F.first("rest").alias("rest"),
                                               F.first(start).alias("start"))
    # At most 4096 bins a source.
    order = Window.partitionBy("source").orderBy(bin_col)
    passed = F.col("start") + F.sum("held").over(order)
    return bins.withColumn("passed", passed).where("passed - held <= rest and rest < passed").select(
        F.col("source").alias("of"), F.col(bin_col).alias(f"{bin_col}_cut"),
        (F.col("passed") - F.col("held")).alias(f"{bin_col}_before"))


def _with_cut(rows: DataFrame, cuts: DataFrame, bin_col: str) -> DataFrame:
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
