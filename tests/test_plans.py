"""Entity loading laws, schema checks and the resumable nightly rebuild."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselake.plans import entities, rebuild
from courselake.sources.raw import RAW_TABLES, SchemaMismatch, read_raw


def test_load_entities_laws(spark, sf001, scratch):
    out = os.path.join(scratch, "ent")
    rows = {r.entity: r.rows for r in entities.load_entities(spark, sf001, out).collect()}
    assert len(rows) == 17
    modules = pq.read_table(os.path.join(sf001, "modules.parquet")).to_pylist()
    assert rows["materials"] == sum(len(m["materials"]) for m in modules)
    subs = pq.read_table(os.path.join(sf001, "submissions.parquet"), columns=["answers"]).to_pylist()
    assert rows["student_answers"] == sum(len(s["answers"]) for s in subs if s["answers"] is not None)
    posts = pq.read_table(os.path.join(sf001, "forum_posts.parquet"), columns=["thread_id"]).to_pylist()
    assert rows["forum_threads"] == len({p["thread_id"] for p in posts})
    logs = spark.read.parquet(os.path.join(out, "interaction_logs"))
    assert logs.count() == logs.select("log_id").distinct().count()


def test_schema_mismatch_fails(spark, scratch):
    # a users file whose user_id is text instead of a number (made up for the test)
    bad = pa.table({"user_id": ["x"], "username": ["u"], "email": ["e"], "full_name": ["f"],
                    "date_of_birth": pa.array([None], pa.date32()), "role": ["Student"], "status": ["Active"],
                    "created_at": pa.array([None], pa.timestamp("us"))})
    pq.write_table(bad, os.path.join(scratch, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch, "users", check=True)


def test_declared_schemas_match_the_exports(spark, sf001):
    for name in RAW_TABLES:
        read_raw(spark, sf001, name, check=True)


def test_column_overview_counts_nulls_and_lists_rules(spark, data_root):
    import pyarrow.compute as pc
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty tables")
    rows = {(r.table_name, r.column_name): r for r in entities.column_overview(spark, odd).collect()}
    assert len(rows) == sum(len(pq.read_schema(os.path.join(odd, f"{n}.parquet"))) for n in RAW_TABLES)
    for name in RAW_TABLES:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        for col in table.column_names:
            assert rows[(name, col)].null_count == (pc.sum(pc.is_null(table[col])).as_py() or 0)
    assert "UQ_Users_Username" in rows[("users", "username")].rules.split(", ")
    assert "CK_Materials_Type" in rows[("modules", "materials")].rules.split(", ")
    assert rows[("users", "date_of_birth")].rules == ""


def test_copies_go_without_shuffling_all_rows(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", None), ("c", None), ("d", 4)], "name string, log_id long")
    kept = entities.without_copies(rows, "log_id")
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", 1), ("b", 2), ("c", None), ("d", 4)]
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(entities, "FEW_COPIES", 0)
    assert entities.without_copies(rows, "log_id").count() == 4


def test_reports_take_the_loaded_log_as_it_is(spark, monkeypatch, scratch, data_root):
    seen = []
    monkeypatch.setattr(rebuild, "REPORTS", {"log": lambda t: seen.append(t) or t.once("interaction_logs", "log_id", "user_id")})
    rebuild.full_rebuild(spark, os.path.join(data_root, "sf0.001"), scratch)
    loaded = spark.read.parquet(os.path.join(scratch, "entities", "interaction_logs"))
    written = spark.read.parquet(os.path.join(scratch, "reports", "log"))
    assert written.count() == loaded.count() == loaded.select("log_id").distinct().count()
    assert "Exchange" not in seen[0].logs._jdf.queryExecution().executedPlan().toString()
