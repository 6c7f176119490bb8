import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courselake.llm.mixing import mix_sources


def plain_targets(sizes):
    """Water-filling by repeated sharing of the excess."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / (sum(weight[s] for s in free) or 1)
        above = {s: 3.0 * sizes[s] for s in free if level * weight[s] > 3 * sizes[s]}
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= above


def test_each_source_reaches_its_target(spark):
    texts = {"hot": ["w " * (1 + i % 9) for i in range(4000)], "a": ["w w w"] * 50, "b": ["x y\x0bz"] * 7, "é": ["w " * 5000, "v"],
             None: ["q " * 20] * 30, "none": [None, "", " \n"]}
    rows = [(i, s, t, 0) for i, (s, t) in enumerate((s, t) for s, ts in texts.items() for t in ts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(re.findall("[^ \t-\r]+", rows[r.doc_id][2] or ""))
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    largest = {s: max(len((t or "").split()) for t in ts) for s, ts in texts.items()}
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert sorted(map(repr, mix_sources(docs.repartition(5)).collect())) == sorted(map(repr, got))


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id < 2000, 'a', 'b') as source", "'one two' as text")
    got = mix_sources(docs, preference=F.when(F.col("doc_id") % 2 == 0, 8.0).otherwise(1.0)).where("source = 'a'")
    copies = dict(got.groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect())
    assert copies[0] > 2 * copies[1]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None)], "doc_id long, source string, text string")
    assert [(r.size, r.taken) for r in mix_sources(docs).collect()] == [(0, 0), (0, 0)]
    assert mix_sources(docs.limit(0)).count() == 0
