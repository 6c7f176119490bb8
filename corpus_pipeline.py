"""Turns raw documents into a training mix, one stage after the other.

Each stage takes the documents that the one before kept, decides about all of them, and returns
those it keeps; its result is stored before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm import decontamination, language_id, mixing, pii, simhash_neardup
from courselake.llm.common import read_table, staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_any_columns(stage: Stage) -> Stage:
    """Let a stage take documents with further columns, whatever their names: it gets them as one.

    A column that the stage adds itself takes the place of one with the same name.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        further = [c for c in docs.columns if c not in COLUMNS]
        if not further:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in COLUMNS]
        out = stage(spark, docs.select(*own, F.struct(*(docs[f"`{c}`"] for c in further)).alias("further_columns")), sf_dir)
        added = [c for c in out.columns if c not in (*own, "further_columns")]
        return out.select(*(F.col(c) if c in own else F.col("further_columns")[c].alias(c) for c in docs.columns if c not in added), *added)

    return run


@with_any_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the identifier accepts, trained on those that are labelled.

    Null and empty texts and those without a letter have no language and go.
    """
    model = language_id.train_language_model(docs)
    columns = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    judged = language_id.identify_languages(docs, model, keep=[*columns, docs["text"].alias("whole_text")])
    return judged.where("accepted").withColumnRenamed("whole_text", "text").select(*docs.columns)


@with_any_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: the one with the smallest id, those without an id last.

    Rows are told apart by a number of their own, so of a repeated row one is kept, and rows that
    share an id but not their text are judged each.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = simhash_neardup.simhash_groups(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


@with_any_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Only the text decides, so it is the key, whatever the ids are."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    leaks = decontamination.contaminated(keyed, read_table(spark, sf_dir, "benchmark"), "_key")
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


@with_any_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and telling words replaced; ``n_chars`` follows the new text."""
    clean = pii.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))


@with_any_columns
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each in one row, with how many copies and words of it.

    Id and text together are the key, so documents without an id or with a shared one are drawn each.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    taken = mixing.mix_sources(keyed, "_key").where("copies > 0").groupBy(F.col("doc_id").alias("_key")).agg(
        F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    return keyed.join(taken, "_key").select(*docs.columns, "copies", "taken")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written and read back for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
