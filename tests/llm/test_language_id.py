from pyspark.sql import functions as F

from courselake.llm import language_id as lang
from courselake.llm.common import read_table


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    got = lang.document_languages(spark, sf001).join(truth, "doc_id").where("held_out and length(lang) > 0")
    assert got.count() > 200
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count()
    assert got.where("accepted").count() >= 0.98 * got.count()


def test_long_texts_count_every_part():
    model = lang.LanguageModel(["a", "b"], lang.np.random.default_rng(3).normal(size=(lang.BUCKETS, 3)))
    model.table[0], model.table[1:, 2] = 0, 1
    text = "some words of a text " * 130_000  # crosses two blocks
    found, counts = lang._features(text)
    want = counts @ model.table[found]
    assert lang.np.allclose(lang._sums(["x", text, "", "y z"], model.table)[1], want)
    assert lang.np.allclose(lang._sums([text], model.table)[0], want)


def test_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", None), (3, "12 $$ 7", "en"), (4, "the thing and that", "en"), (5, "der und die ist", "de"),
            (5, "der und die ist", "de"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = lang.identify_languages(docs, lang.train_language_model(docs)).collect()
    assert [r.lang_pred == "und" and r.score == 0 and not r.accepted for r in got] == [True] * 3 + [False] * 4
    assert all(r.lang_pred in ("en", "de") and 0 <= r.score <= 1 for r in got[3:])
    nothing = lang.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in lang.identify_languages(docs, nothing).collect()} == {"und"}
    assert lang.identify_languages(docs.limit(0), nothing).count() == 0
