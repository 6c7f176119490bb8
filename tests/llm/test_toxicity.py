from itertools import product

import numpy as np

from courselake.llm import toxicity as tox
from courselake.llm.common import read_table


def test_marginals_equal_enumeration_of_all_tag_sequences():
    rng = np.random.default_rng(4)
    odds, moves = np.exp(rng.normal(0, 2, 9)), np.exp(rng.normal(0, 1, (2, 2)))
    first = np.isin(np.arange(9), [0, 1, 6])
    want = []
    for part in np.split(odds, [1, 6]):
        total, hit = 0.0, np.zeros(len(part))
        for tags in product((0, 1), repeat=len(part)):
            path = (0, *tags, 0)
            weight = np.prod([moves[a, b] for a, b in zip(path, path[1:])]) * np.prod(part[np.array(tags) == 1])
            total, hit = total + weight, hit + weight * np.array(tags)
        want += list(hit / total)
    assert np.allclose(tox.chain_marginals(odds, first, moves), want)


def test_held_out_documents_and_offsets(spark, data_root):
    data = f"{data_root}/sf0.1"
    rows = tox.document_toxicity(spark, data).join(read_table(spark, data, "labels"), "doc_id").where("held_out").toPandas()
    hit = rows.predicted == 1
    assert (hit & (rows.toxic == 1)).sum() >= 0.8 * (rows.toxic == 1).sum()
    assert (hit & (rows.toxic == 0)).sum() <= 0.03 * (rows.toxic == 0).sum()


def test_spans_cover_whole_tokens_and_odd_texts_have_scores(spark):
    # Made-up insults and filler for the test.
    filler = [" ".join(f"w{(i * 7 + k * k) % 90}" for k in range(30)) for i in range(120)]
    texts = [f"{t} {t[:i % 50].strip()} zonk" if i % 3 == 0 else t for i, t in enumerate(filler)]
    model = tox.fit_field(texts, np.array([i % 3 == 0 for i in range(120)], int))
    (high, spans), (low, none), *empty = model.judge(["é w1 Zonk zonk w2", filler[1], "", None])
    assert spans == [{"start": 5, "end": 14}] and high > 0.5 > low and none == [] and empty[0] == empty[1]
    docs = spark.createDataFrame([(None, None, 1), (1, "zonk", 2), (1, "zonk", 2), (2, "w1 " * 100_000, 3)],
                                 "doc_id long, text string, score int")
    assert [r.score > 0.5 for r in tox.score_toxicity(docs, model).collect()] == [False, True, True, False]
    untrained = tox.train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert tox.score_toxicity(docs.limit(0), untrained).count() == 0


def test_labelled_texts_without_a_word(spark):
    docs = spark.createDataFrame([(1, "..."), (2, ""), (3, None), (4, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    model = tox.train_toxicity_model(docs, labels)
    assert all(0 < r.score < 0.5 for r in tox.score_toxicity(docs, model).collect())
