"""Loading the raw exports into seventeen typed entity tables, and validating them.

The raw exports nest materials in modules, questions and their options in
assignments, and answers in submissions; the entity tables hold those
lists unnested, each row with its parent key. Three exports carry exact
repeated rows, which are written once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform
from courselake.operators.forum import threads_frame
from courselake.operators.progress import materials_frame
from courselake.operators.rules import (all_rule_ids, answers_frame, options_frame, questions_frame, rule_columns,
                                        violations)
from courselake.session import run_concurrently, run_dir
from courselake.sources.raw import RAW_SCHEMAS, RAW_TABLES, REPEAT_KEYS, Tables, as_tables

ENTITIES = ("users", "categories", "courses", "modules", "materials", "enrollments", "assignments", "questions",
            "question_options", "submissions", "student_answers", "grades", "forum_threads", "forum_posts",
            "recommendations", "interaction_logs", "certificates")


def entity_frames(t: Tables) -> dict[str, DataFrame]:
    """The seventeen entities as DataFrames (nested lists unnested, repeats once)."""
    threads = threads_frame(t).select("thread_id", "course_id", F.col("title").alias("thread_title"),
                                      "thread_created_by", "created_at")
    return {
        "users": t.users,
        "categories": t.categories,
        "courses": t.courses,
        "modules": t.modules.drop("materials"),
        "materials": materials_frame(t).select("material_id", "module_id", "title", "material_type", "content_url",
                                               "order_index", "created_at"),
        "enrollments": t.enrollments,
        "assignments": t.assignments.drop("questions"),
        "questions": questions_frame(t).drop("options"),
        "question_options": options_frame(t),
        "submissions": t.submissions.drop("answers"),
        "student_answers": answers_frame(t),
        "grades": t.grades,
        "forum_threads": threads,
        "forum_posts": t.forum_posts,
        "recommendations": t.recommendations,
        "interaction_logs": t.logs.sortWithinPartitions("created_at"),
        "certificates": t.certificates,
    }


#: Most repeated ids that every task gets as a whole; with more, all rows are shuffled.
FEW_COPIES = 5_000_000


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """Like ``rows.dropDuplicates([key])``, but only rows whose key occurs again are shuffled.

    The keys that occur again are found and stored first.
    """
    # Most keys occur once, so they are shuffled before they are counted.
    again = rows.select(key).repartition(key).groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("_again"))
    path = run_dir(rows.sparkSession, "repeated-keys")
    again.write.parquet(path)
    stored = rows.sparkSession.read.schema(again.schema).parquet(path)
    if stored.count() > FEW_COPIES:
        return rows.dropDuplicates([key])
    marked = rows.join(F.broadcast(stored), key, "left")
    single = F.col("_again").isNull() & F.col(key).isNotNull()
    return marked.where(single).select(*rows.columns).unionByName(marked.where(~single).select(*rows.columns).dropDuplicates([key]))


def write_entities(spark, data_dir: str, out_dir: str) -> DataFrame:
    """Read every raw table with its declared schema (mismatch fails), write the entities.

    Returns (entity, rows) with the row count of each written table, taken
    from the written files' metadata.
    """
    t = Tables(spark, data_dir, check=True)
    # footer check of every raw file before anything is written
    run_concurrently([lambda name=name: t.raw(name) for name in RAW_TABLES], workers=8)
    # The log is by far the largest table and has few copies.
    logs = without_copies(t.logs_all, REPEAT_KEYS["interaction_logs"])
    frames = entity_frames(t.with_clean("interaction_logs", logs))
    run_concurrently([lambda name=name: frames[name].write.mode("overwrite").parquet(os.path.join(out_dir, name))
                      for name in ENTITIES])
    counts = run_concurrently([lambda name=name: spark.read.parquet(os.path.join(out_dir, name)).count()
                               for name in ENTITIES])
    return spark.createDataFrame(list(zip(ENTITIES, counts)), "entity string, rows bigint")


def load_entities(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load job: write the seventeen entity tables and report rows written per entity."""
    out_dir = out_dir or run_dir(spark, "entities")
    return conform(write_entities(spark, data_dir, out_dir), "entity string, rows bigint")


def validate_entities(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every integrity rule; write the violations and the per-rule summary.

    Returns the summary (rule_id, violations) as written, rules without
    violations included.
    """
    t = as_tables(spark, data_dir)
    out_dir = out_dir or run_dir(spark, "validation")
    viol = violations(t)
    viol.write.mode("overwrite").parquet(os.path.join(out_dir, "violations"))
    written = spark.read.parquet(os.path.join(out_dir, "violations"))
    counts = written.groupBy("rule_id").agg(F.count(F.lit(1)).alias("violations"))
    ids = spark.createDataFrame([(r,) for r in all_rule_ids()], "rule_id string")
    summary = F.broadcast(ids).join(counts, "rule_id", "left").fillna(0, ["violations"])
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    return conform(spark.read.parquet(os.path.join(out_dir, "summary")), "rule_id string, violations bigint")


def dataset_overview(src, data_dir=None) -> DataFrame:
    """Rows, top-level columns and distinct rows of each raw table.

    Tables whose first column never repeats have as many distinct rows as
    rows; the three tables with repeats repeat whole rows under one id, so
    their distinct rows are the distinct ids (no full-row comparison).
    """
    t = as_tables(src, data_dir)
    parts = []
    for name in RAW_TABLES:
        df = t.raw(name)
        key = REPEAT_KEYS.get(name)
        distinct = F.countDistinct(key) if key else F.count(F.lit(1))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), distinct.alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(df.columns)).alias("column_count"), "distinct_rows"))
    return conform(reduce(DataFrame.unionByName, parts),
                   "table_name string, row_count bigint, column_count int, distinct_rows bigint")


def column_overview(src, data_dir=None) -> DataFrame:
    """Every top-level column of every raw table: type, null count and the rules that check it.

    Null counts come from one aggregate pass per table; the rule list is
    taken from the rule registries (nested entities are listed under the
    list column that holds them).
    """
    t = as_tables(src, data_dir)
    parts = []
    for name in RAW_TABLES:
        df = t.raw(name)
        counts = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint").alias(c)
                          for c in df.columns])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                          for c in df.columns])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    nulls = reduce(DataFrame.unionByName, parts)
    rules_by_column: dict[tuple[str, str], list[str]] = {}
    for table, col, rid in rule_columns():
        rules_by_column.setdefault((table, col), []).append(rid)
    # Declared layout of the exports: one row per column (about a hundred rows, fixed by the schemas).
    meta = [(name, f.name, i + 1, f.dataType.simpleString(), ", ".join(sorted(rules_by_column.get((name, f.name), []))))
            for name in RAW_TABLES for i, f in enumerate(RAW_SCHEMAS[name].fields)]
    layout = t.spark.createDataFrame(meta, "table_name string, column_name string, position int, "
                                           "data_type string, rules string")
    out = F.broadcast(layout).join(nulls, ["table_name", "column_name"])
    return conform(out, "table_name string, column_name string, position int, data_type string, "
                        "null_count bigint, rules string")
