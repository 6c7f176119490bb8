from functools import reduce

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm import decontamination as dec
from courselake.llm.common import read_table


def plain_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


@given(st.lists(st.sampled_from("abcde"), min_size=1, max_size=30), st.lists(st.sampled_from("abcdef"), max_size=60))
def test_common_subsequence(a, b):
    assert dec.common_subsequence(a, b) == plain_lcs(a, b)


def test_finds_exact_and_paraphrased_items_and_leaves_clean_documents(spark, sf001):
    docs, items = read_table(spark, sf001, "documents").select("doc_id", "text"), read_table(spark, sf001, "benchmark")
    rng = np.random.default_rng(6)
    filler = [r.text.split() for r in docs.where("length(text) > 2000 and doc_id % 7 = 1").limit(40).collect()]
    planted = []
    for k, item in enumerate(items.orderBy("item_id").limit(40).collect()):
        words = [w for w in item.text.split() if rng.random() > 0.12]
        at = int(rng.integers(0, 200))
        planted.append((100_000 + item.item_id, " ".join(filler[k % len(filler)][:at] + words + filler[k % len(filler)][at:])))
    both = docs.unionByName(spark.createDataFrame(planted, docs.schema)).withColumn("item_id", F.lit("x"))
    got = dec.contaminated(both, items)
    hits = {(r.doc_id, r.item_id) for r in got.collect()}
    assert sum((100_000 + r.item_id, r.item_id) in hits for r in items.limit(40).collect()) >= 38
    exact = docs.crossJoin(F.broadcast(items.withColumnRenamed("text", "item"))).where("instr(text, item) > 0")
    verbatim = {(r.doc_id, r.item_id) for r in exact.select("doc_id", "item_id").collect()}
    assert verbatim <= hits
    own = {h for h in hits if h[0] < 100_000}
    assert len(own) <= 1.5 * len(verbatim) + 3


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "one two three four five"), (3, "one two three four five " * 9000)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three. Four five"), (8, None), (None, "x"), (9, "...")], "item_id long, text string")
    assert {r.doc_id for r in dec.contaminated(docs, items).collect()} == {None, 3}
    assert dec.contaminated(docs, items.limit(0)).count() == 0
    assert dec.contaminated(docs.limit(0), items).count() == 0


def test_finds_each_of_thousands_of_items(spark):
    # Made-up words, items and documents for the test.
    rng = np.random.default_rng(12)
    words = np.array([f"w{k}" for k in range(6000)])
    often = 1 / np.arange(1, 6001)
    line = lambda n: list(rng.choice(words, n, p=often / often.sum()))
    items = [line(int(rng.integers(12, 70))) for _ in range(2000)]
    docs, held = [], set()
    for i, item in enumerate(items):
        left = [w for w in item if i % 2 or rng.random() > 0.12]
        docs.append((i, " ".join(line(int(rng.integers(0, 90))) + left + line(60))))
        answer = item[-max(1, len(item) // 4):]
        if plain_lcs(item, left) >= 0.7 * len(item) and plain_lcs(answer, left) >= 0.5 * len(answer):
            held.add((i, i))
    got = dec.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert len(held) > 1900 and held <= {(r.doc_id, r.item_id) for r in got.collect()}


def test_finds_an_item_in_many_near_copies_that_lack_its_rarest_word(spark):
    # Made-up words for the test.
    item = [f"q{k}" for k in range(20)]
    docs = [(i, " ".join([*item[:9], "other", *item[10:], f"n{i}"])) for i in range(60)] + [(100 + i, f"x{i} y z") for i in range(100)]
    docs.append((500, "q9"))
    got = dec.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == set(range(60))


def test_passage_axes_equal_a_full_decomposition(spark):
    # Made-up topics for the test: 30 groups of words, so there are at most 30 directions.
    rng = np.random.default_rng(9)
    docs = [np.repeat(30 * np.arange(4) + int(rng.integers(1, 31)), 8).astype(np.uint16) for _ in range(400)]
    rows = spark.createDataFrame([(i, bytearray(d.tobytes())) for i, d in enumerate(docs)], "doc_id long, words binary")
    weights = np.append(1.0, rng.uniform(1, 3, 120))
    matrix = np.zeros((400, 121))
    for k, d in enumerate(docs):
        np.add.at(matrix[k], d, weights[d])
    matrix /= np.sqrt([(weights[d] ** 2).sum() for d in docs])[:, None]
    axes = dec.passage_axes(rows, weights)
    assert axes.shape[1] == np.linalg.matrix_rank(matrix) and np.allclose(axes.T @ axes, np.eye(axes.shape[1]))
    assert np.allclose(matrix @ axes @ axes.T, matrix, atol=1e-6)


def test_passage_axes_cover_words_of_single_documents_among_many(spark):
    # Made-up words for the test: one is in 60,000 documents, 24 others in one each.
    def words(*found):
        return F.lit(bytearray(np.array(found, np.uint16).tobytes()))

    rare = [spark.range(1).select(words(k)) for k in range(2, 26)]
    rows = reduce(DataFrame.union, rare, spark.range(60_000).select(words(1).alias("words")))
    axes = dec.passage_axes(rows, np.ones(26))
    assert np.allclose((axes ** 2).sum(1), [0] + [1] * 25, atol=1e-6)
