"""Integrity rules, stated by the stored row that breaks them.

``rules`` reports the entity that is at fault. A batch that removes or refuses rows needs to know which
row of which table holds it: an answer lies in a submission, a question in an assignment. Besides, some
rules depend on other rows being there (a course needs its owner, a submission needs an enrollment).
They are stated here as keys that rows need and keys that rows give, so that one join finds every row
whose needs aren't met, also after other rows have gone.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import in_values, is_value, key
from courselake.operators import rules
from courselake.operators.rules import ID_COLUMN
from courselake.sources.raw import RAW_TABLES, Tables

#: Entities that lie inside the rows of a table.
NESTED = {"materials": "modules", "questions": "assignments", "question_options": "assignments",
          "student_answers": "submissions"}

#: Rules between tables that only the row itself and what it refers to can break.
_PAIR_RULES = [r for r in rules.SINGLE_RULES if r not in ("rule_submit_enrolled", "published_without_module")]


def table_of(entity: str) -> str:
    return NESTED.get(entity, entity)


def entity_rows(t: Tables, entity: str) -> DataFrame:
    """The rows of an entity, with ``row_id`` of the table row that each lies in."""
    if entity == "question_options":
        df = rules.questions_frame(t).select("assignment_id", "question_id", F.inline("options"))
    else:
        df = rules.entity_frame(t, entity, once=False)
    return df.withColumn("row_id", F.col(ID_COLUMN[table_of(entity)]))


def _entities(tables: Iterable[str]) -> list[str]:
    return [e for e in (*RAW_TABLES, *NESTED) if table_of(e) in tables]


def _own_rules(judged: Tables, tables: Iterable[str]) -> list[DataFrame]:
    """Domain, range, pattern and length rules: one pass over each entity."""
    found = []
    for entity in _entities(tables):
        if failing := rules.own_conditions(entity):
            broken = F.filter(F.array(*(F.when(condition, rule) for rule, condition in failing)), lambda r: r.isNotNull())
            found.append(entity_rows(judged, entity).select(F.lit(table_of(entity)).alias("table_name"), "row_id", F.explode(broken).alias("rule_id")))
    return found


def _pair_rules(judged: Tables, tables: Iterable[str]) -> list[DataFrame]:
    """Role, score and option rules; rows that a rule looks up come from the same handle."""
    found = []
    for rule in _PAIR_RULES:
        table = rules.SINGLE_RULE_COLUMNS[rule][0]
        if table in tables:
            found.append(rules.SINGLE_RULES[rule](judged).select(
                F.lit(table).alias("table_name"), F.col(ID_COLUMN[table]).alias("row_id"), F.lit(rule).alias("rule_id")))
    return found


def repeated_keys(judged: Tables, tables: Iterable[str], stored: Tables | None = None) -> list[DataFrame]:
    """Judged rows that repeat a declared-unique key, all but the first row of each key.

    The first row of a key is a ``stored`` one if there is any (these aren't judged), else the judged
    one with the smallest id.
    """
    found = []
    for rule, entity, columns in rules.UNIQUE_RULES:
        if table_of(entity) not in tables:
            continue
        names = [f"_k{i}" for i in range(len(columns))]

        def keyed(t: Tables, new: bool) -> DataFrame:
            return entity_rows(t, entity).select("row_id", F.struct(F.lit(new).alias("new"), F.col(ID_COLUMN[entity]).alias("id")).alias("place"), *(
                (key(c) if text else F.col(c)).alias(n) for n, (c, text) in zip(names, columns)))

        own = keyed(judged, True)
        rows = own if stored is None else own.unionByName(keyed(stored, False))
        first = rows.groupBy(*names).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
        hits = own.join(first, [own[n].eqNullSafe(first[n]) for n in names]).where("place <> first")
        found.append(hits.select(F.lit(table_of(entity)).alias("table_name"), "row_id", F.lit(rule).alias("rule_id")))
    return found


def kinds_needed(tables: Iterable[str]) -> set[str]:
    """Kinds of keys that rows of ``tables`` may need."""
    kinds = {target for _, entity, _, target, _ in rules.FOREIGN_KEYS if table_of(entity) in tables}
    return kinds | ({"course modules"} if "courses" in tables else set()) | ({"access"} if "submissions" in tables else set())


def _want(rule: str, kind: str, needed: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule_id"), F.lit(kind).alias("kind"), needed.alias("key"), F.lit(0).cast("bigint").alias("other"))


def needed_keys(judged: Tables, tables: Iterable[str]) -> DataFrame:
    """(table_name, row_id, rule_id, kind, key, other): what each row needs some other row to give."""
    parts = []
    for entity in _entities(tables):
        wants = [_want(rule, target, F.col(column)) for rule, own, column, target, _ in rules.FOREIGN_KEYS if own == entity]
        if entity == "courses":
            wants.append(_want("published_without_module", "course modules", F.when(is_value("status", "Published"), F.col("course_id"))))
        if wants:
            parts.append(entity_rows(judged, entity).select(F.lit(table_of(entity)).alias("table_name"), "row_id", F.inline(F.array(*wants))))
    if "submissions" in tables:
        parts.append(judged.submissions.join(judged.assignments.select("assignment_id", "course_id"), "assignment_id").select(
            F.lit("submissions").alias("table_name"), F.col("submission_id").alias("row_id"), F.lit("rule_submit_enrolled").alias("rule_id"),
            F.lit("access").alias("kind"), F.col("student_id").alias("key"), F.col("course_id").alias("other")))
    return reduce(DataFrame.unionByName, parts).where("key is not null")


def given_keys(known: Tables, kinds: Iterable[str] | None = None) -> DataFrame:
    """(table_name, row_id, kind, key, other): the keys that each row gives to those that need them."""
    targets = {target: column for _, _, _, target, column in rules.FOREIGN_KEYS}
    parts = [entity_rows(known, entity).select(F.lit(table_of(entity)).alias("table_name"), "row_id", F.lit(entity).alias("kind"),
                                               F.col(column).alias("key"), F.lit(0).cast("bigint").alias("other"))
             for entity, column in targets.items() if kinds is None or entity in kinds]
    if kinds is None or "course modules" in kinds:
        parts.append(known.modules.select(F.lit("modules").alias("table_name"), F.col("module_id").alias("row_id"), F.lit("course modules").alias("kind"),
                                          F.col("course_id").alias("key"), F.lit(0).cast("bigint").alias("other")))
    if kinds is None or "access" in kinds:
        parts.append(known.enrollments_all.where(in_values("status", ("Active", "Completed"))).select(
            F.lit("enrollments").alias("table_name"), F.col("enrollment_id").alias("row_id"), F.lit("access").alias("kind"),
            F.col("student_id").alias("key"), F.col("course_id").alias("other")))
    return reduce(DataFrame.unionByName, parts)


def unmet(needs: DataFrame, gives: DataFrame) -> DataFrame:
    """The rows of ``needs`` whose key nobody gives."""
    return rules.rows_without_key(needs, gives, ["kind", "key", "other"]).select("table_name", "row_id", "rule_id")


def broken_by_row(broken: DataFrame) -> DataFrame:
    """(table_name, row_id, broken_rules): each row with its rules once, in code-point order."""
    listed = broken.groupBy("table_name", "row_id").agg(F.array_sort(F.collect_set("rule_id")).alias("broken_rules"))
    # Whether a student may submit is only judged while the assignment exists.
    return listed.withColumn("broken_rules", F.when(F.array_contains("broken_rules", "submissions.assignment_id"), F.array_remove(
        "broken_rules", "rule_submit_enrolled")).otherwise(F.col("broken_rules")))


def broken_rules(judged: Tables, tables: Iterable[str]) -> DataFrame:
    """(table_name, row_id, rule_id) of all rules but unique keys and needs."""
    return reduce(DataFrame.unionByName, [*_own_rules(judged, tables), *_pair_rules(judged, tables)])
