from pyspark.sql import functions as F

import corpus_pipeline
from courselake.llm.common import read_table


def test_every_stage_decides_about_what_it_gets(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, sf001), "stage")
        kept[name] = docs.count()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert before >= kept["language identification"] >= 0.99 * before
    assert kept["language identification"] > kept["near-duplicate removal"] > kept["benchmark decontamination"]
    assert kept["benchmark decontamination"] == kept["personal data"] >= kept["source mix"] > 0
    assert docs.where("text rlike '@mail[0-9]'").count() == 0


def test_repeated_rows_and_missing_ids(spark, sf001):
    texts = [r.text for r in read_table(spark, sf001, "documents").where("lang = 'en' and length(text) > 1500").orderBy("doc_id").limit(6).collect()]
    rows = [(1, texts[0])] * 30 + [(2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (None, texts[0]), (3, texts[5])]
    docs = spark.createDataFrame([(*r, "en", "web", len(r[1])) for r in rows], read_table(spark, sf001, "documents").schema)
    alone = {(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (3, texts[5])}
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, alone))
    item = read_table(spark, sf001, "benchmark").where("length(text) > 150").first().text
    leaking = spark.createDataFrame([(i, item, "en", "web", len(item)) for i in (3, None)], docs.schema)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept.unionByName(leaking), sf001)
    assert item not in {r.text for r in clean.collect()} and {(r.doc_id, r.text) for r in clean.collect()} >= {(3, texts[5]), (None, texts[3])}
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, sf001).collect()
    assert len(mixed) == len(docs.collect()) and {(r.doc_id, r.text) for r in mixed} == {tuple(r) for r in rows}


def test_documents_with_any_columns_pass_every_stage(spark, sf001):
    names = ["score", "accepted", "lang_pred", "whole_text", "_id", "_hash", "_spans", "_key", "_row", "copies", "taken", "a.b"]
    docs = read_table(spark, sf001, "documents").where("doc_id < 300")
    docs = docs.select("text", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names), "doc_id", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.staged(stage(spark, docs, sf001), "stage")
        last = name == corpus_pipeline.STAGES[-1][0]
        kept = [c for c in docs.columns if not last or c not in ("copies", "taken")]
        assert out.columns == kept + ["copies", "taken"] * last
        assert out.count() > 0 and all(r[n] == f"{n} {r.doc_id}" for r in out.collect() for n in names if n in kept)
        docs = out


def test_no_document_at_all(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, sf001), "stage")
        assert docs.count() == 0
