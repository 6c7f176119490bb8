"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("num", v.normalize())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, float):
        return ("num", Decimal(repr(round(v, 9))).normalize())
    return v


def as_bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_df, ref_cols, ref_rows, name=""):
    cols = spark_df.columns
    assert cols == ref_cols, f"{name}: columns {cols} != {ref_cols}"
    got = as_bag(spark_df.collect())
    want = as_bag(ref_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"only in Spark {extra}; only in reference {missing}")
