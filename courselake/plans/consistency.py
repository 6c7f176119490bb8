"""Keeping the platform free of rows that break its integrity rules.

``consistent_snapshot`` cleans what is stored, ``apply_rules`` guards what is added.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import conform
from courselake.operators import row_rules
from courselake.operators.rules import FEW_KEYS, ID_COLUMN
from courselake.plans import store
from courselake.session import measured_broadcasts, run_concurrently, run_dir
from courselake.sources.raw import RAW_TABLES, Tables, as_tables

REMOVED = "table_name string, row_id bigint, round int, broken_rules array<string>"
_ROW = ["table_name", "row_id"]


def rows_to_remove(t: Tables, work: str) -> DataFrame:
    """(table_name, row_id, round, broken_rules) of every row that has to go until no rule is broken.

    The first round judges all rows by all rules. Afterwards a row can only break a rule because a row
    that it needs has gone, so each further round looks at the keys that the last one took away. The
    keys that rows need and give are written once under ``work``; a round reads only the kinds that
    it can affect.
    """
    spark, keys = t.spark, ["kind", "key", "other"]
    links = {"needs": row_rules.needed_keys(t, RAW_TABLES), "gives": row_rules.given_keys(t)}
    run_concurrently([lambda n=n, df=df: df.write.partitionBy("kind").parquet(os.path.join(work, n)) for n, df in links.items()])
    needs, gives = (spark.read.schema(df.schema).parquet(os.path.join(work, n)).select(*df.columns) for n, df in links.items())
    kinds_of = {table: {e for e in [table, *row_rules.NESTED] if row_rules.table_of(e) == table} for table in RAW_TABLES}
    kinds_of["modules"].add("course modules")
    kinds_of["enrollments"].add("access")

    def removed() -> DataFrame:
        return spark.read.schema(REMOVED).parquet(os.path.join(work, "removed", "*"))

    broken = reduce(DataFrame.unionByName, [row_rules.broken_rules(t, RAW_TABLES), *row_rules.repeated_keys(t, RAW_TABLES),
                                            row_rules.unmet(needs, gives)])
    number = 1
    while True:
        path = os.path.join(work, "removed", str(number))
        row_rules.broken_by_row(broken).withColumn("round", F.lit(number)).write.parquet(path)
        gone = spark.read.schema(REMOVED).parquet(path)
        # At most one value for each of the twelve tables.
        tables = [r.table_name for r in gone.select("table_name").distinct().collect()]
        if not tables:
            return removed()
        kinds = sorted(set().union(*(kinds_of[name] for name in tables)))
        given = gives.where(F.col("kind").isin(kinds))
        lost = given.join(gone.select(*_ROW), _ROW, "left_semi").select(*keys).distinct()
        kept = given.join(lost, keys, "left_semi").join(removed().select(*_ROW), _ROW, "left_anti").select(*keys)
        lost = lost.join(kept, keys, "left_anti")
        broken = (needs.where(F.col("kind").isin(kinds)).join(lost, keys).select(*_ROW, "rule_id")
                  .join(removed().select(*_ROW), _ROW, "left_anti"))
        number += 1


def consistent_snapshot(src, data_dir=None, root: str | None = None) -> DataFrame:
    """Write a copy of the platform in which no integrity rule is broken.

    Rows that break a rule are removed round by round, since removing a row can leave others without
    what they refer to. Of rows that share a unique key the one with the smallest id stays, unless
    another rule removes it. ``root`` receives the twelve tables, exact repeats once, and for each a
    table ``quarantine_<name>`` with the removed rows, the round and the rules that they broke.

    Returns one row for each removed row. Doing it again on the written tables removes nothing.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "consistent")
    with measured_broadcasts(t.spark):
        removed = rows_to_remove(t, run_dir(t.spark, "consistency"))
        # At most one number for each of the twelve tables: where few rows go, the table isn't shuffled to find them.
        number = {r.table_name: r["count"] for r in removed.groupBy("table_name").count().collect()}
        tables = {}
        for name in RAW_TABLES:
            own = removed.where(F.col("table_name") == name).select(F.col("row_id").alias(ID_COLUMN[name]), "round", "broken_rules")
            own = F.broadcast(own) if number.get(name, 0) <= FEW_KEYS else own
            tables[name] = t.once(name).join(own, ID_COLUMN[name], "left_anti")
            tables[f"quarantine_{name}"] = t.raw(name).join(own, ID_COLUMN[name]).dropDuplicates([ID_COLUMN[name]])
        store.publish(t.spark, root, tables)
    return conform(removed, "table_name string, row_id bigint, round int")


def check_batch(t: Tables, table: str, batch: DataFrame) -> DataFrame:
    """(row_id, broken_rules) of each row of ``batch`` that may not join the stored rows of ``table``.

    The batch is judged as if all of it were stored; stored rows aren't judged. Of new rows that share
    a unique key which no stored row has, the one with the smallest id may join.
    """
    judged = t.with_tables(**{table: batch})
    both = t.with_tables(**{table: t.raw(table).unionByName(batch)})
    broken = [row_rules.broken_rules(judged, [table]), *row_rules.repeated_keys(judged, [table], t), row_rules.unmet(
        row_rules.needed_keys(judged, [table]), row_rules.given_keys(both, row_rules.kinds_needed([table])))]
    return row_rules.broken_by_row(reduce(DataFrame.unionByName, broken)).select("row_id", "broken_rules")


def add_batch(t: Tables, batch: dict[str, DataFrame], root: str, all_or_nothing: bool = False) -> tuple[Tables, DataFrame]:
    """Add the rows of ``batch`` (table name to new rows) that break no integrity rule, table by table.

    Each table is checked against the stored rows and what earlier tables have accepted. The tables are
    written under ``root`` with their accepted rows; refused rows go to ``refused_<table>`` with the
    rules that they broke. With ``all_or_nothing`` one refused row refuses all new rows of its table.
    Returns the tables as they are afterwards and (table_name, row_id, accepted, broken_rules).
    """
    outcomes = []
    for table, rows in batch.items():
        key = ID_COLUMN[table]
        rows = rows.dropDuplicates([key])
        broken = check_batch(t, table, rows).withColumnRenamed("row_id", key)
        store.publish(t.spark, root, {f"new_{table}": rows.join(broken, key, "left").withColumn(
            "broken_rules", F.coalesce("broken_rules", F.array().cast("array<string>"))).withColumn("accepted", F.size("broken_rules") == 0)})
        judged = store.read_table(t.spark, root, f"new_{table}")
        if all_or_nothing and not judged.where("not accepted").isEmpty():
            judged = judged.withColumn("accepted", F.lit(False))
        stored = t.raw(table)
        store.publish(t.spark, root, {table: stored.unionByName(judged.where("accepted").select(*stored.columns)),
                                      f"refused_{table}": judged.where("not accepted").drop("accepted")})
        t = t.with_tables(**{table: store.read_table(t.spark, root, table)})
        outcomes.append(judged.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "accepted", "broken_rules"))
    return t, reduce(DataFrame.unionByName, outcomes)


def apply_rules(src, data_dir=None, root: str | None = None, since: str = "2026-03-01 00:00:00",
                all_or_nothing: bool = False) -> DataFrame:
    """Treat enrollments, submissions and grades from ``since`` on as new, and add those that break no rule.

    A submission may rest on a new enrollment and a grade on a new submission, if these were accepted.
    """
    t = as_tables(src, data_dir)
    stored, batch = {}, {}
    for table, column in (("enrollments", "enroll_date"), ("submissions", "submitted_at"), ("grades", "graded_at")):
        new = F.col(column) >= F.lit(since).cast("timestamp_ntz")
        stored[table], batch[table] = t.raw(table).where(~new), t.raw(table).where(new)
    _, outcomes = add_batch(t.with_tables(**stored), batch, root or run_dir(t.spark, "new_rows"), all_or_nothing)
    return conform(outcomes, "table_name string, row_id bigint, accepted boolean, broken_rules array<string>")
