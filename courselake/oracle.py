"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``<query>.sql`` file beside the operator, job or stream module states
what that query returns as plain SQL over the raw tables (registered as
views under their own names). The statements are written from the query
definitions, independently of the DataFrame code, and use integer
arithmetic where the result is a rounded decimal.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
SQL_DIRS = [os.path.join(_HERE, sub, "sql") for sub in ("operators", "plans", "streaming")]


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out: dict[str, str] = {}
    for folder in SQL_DIRS:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    # Validation reports the same summary.
    out["validate_entities"] = out["rule_summary"]
    return out


def run_reference(sql: str, data_dir: str, tables: list[str] | None = None):
    """Run reference SQL in DuckDB over the parquet tables of ``data_dir``; returns (columns, rows)."""
    import duckdb
    from courselake.sources.raw import RAW_TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
