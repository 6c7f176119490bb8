import numpy as np
from pyspark.sql import functions as F

from courselake.llm import repeats
from courselake.llm.anchors import find_anchors, texts_holding
from courselake.llm.common import read_table
from courselake.llm.repeats import common_prefix_intervals, remove_repeats
from tests.test_plans_shape import plan_text


def plain(texts, length=100):
    """Bytes left of every text, by remembering every passage seen."""
    seen, left = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        left[doc] = bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return left


def test_intervals_group_equal_prefixes():
    rng = np.random.default_rng(9)
    for length in (8, 20, 21, 100):
        data = np.concatenate([rng.integers(0, 2, 600), np.tile(rng.integers(0, 3, 37), 9), np.zeros(length, int)]).astype(np.uint8)
        order, interval = common_prefix_intervals(data, length)
        whole = bytes(data) + bytes(length)
        keys = [whole[i:i + length] for i in order]
        assert [a == b for a, b in zip(interval, interval[1:])] == [a == b for a, b in zip(keys, keys[1:])]
        assert keys == sorted(keys)


def test_removed_bytes_equal_a_scan_of_all_passages(spark):
    rng = np.random.default_rng(10)
    words = ["ab", "c", "défi", "g ", "東京", "h" * 9]
    line = lambda n: "".join(rng.choice(words, n))
    shared = [line(60), line(25), line(300)]
    texts = {i: line(int(rng.integers(0, 80))) + shared[i % 3][int(rng.integers(0, 40)):] + line(10) for i in range(70)}
    texts |= {100 + i: texts[i] for i in range(20)} | {200: None, 201: "", 202: "a" * 5000, 203: "a" * 99, 204: "a" * 100, 205: "xy" * 3000}
    texts |= {210 + i: texts[7][:i * 9] + "#" + texts[7][i * 9:] for i in range(30)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, doc int").repartition(7)
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs).collect()}
    assert got == plain(texts)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs).collect()}
    assert got == plain({r.doc_id: r.text for r in docs.collect()})


def test_rows_without_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(None, "q" * 40 + "r" * 90), (1, "q" * 40 + "r" * 90), (1, "q" * 40 + "r" * 90)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeats(docs).select("doc_id", F.col("kept")).collect())
    assert got == [(0, 0), (1, 130), (1, 130)]


def test_crowded_anchors_lose_no_passage(spark):
    rng = np.random.default_rng(12)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    line = letters(260)
    # Parts of one line, of all lengths around a passage's, between letters that differ, and copies of some.
    texts = {i: letters(int(rng.integers(0, 120))) + line[int(rng.integers(0, 90)):][:int(rng.integers(40, 170))] + letters(int(rng.integers(0, 120)))
             for i in range(300)}
    texts |= {400 + i: letters(9) + texts[i] + texts[i + 1] for i in range(0, 60, 3)} | {500: "ab" * 400, 501: "ba" * 300}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    for crowd in (1, 20):
        assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs, crowd=crowd).collect()} == plain(texts)


def test_crowded_anchors_are_cut_without_shuffling_the_texts(spark, monkeypatch):
    rng = np.random.default_rng(14)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    line = letters(90)
    texts = {i: letters(50) + line + letters(50) for i in range(40)}
    texts |= {60 + i: texts[i] for i in range(5)}
    plans, staged = [], repeats.staged

    def noted(df, name):
        plans.append((name, plan_text(df, "simple")))
        return staged(df, name)

    monkeypatch.setattr(repeats, "staged", noted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (bytes(r.kept), len(r.removed)) for r in remove_repeats(docs, crowd=20).collect()} == plain(texts)
    longer = [plan for name, plan in plans if name == "longer"]
    assert longer and "Join" not in longer[0]


def test_only_what_places_share_is_transformed(monkeypatch):
    rng = np.random.default_rng(16)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    texts = {i: letters(400) for i in range(40)}
    # Copies with one or two changes, some parts of them, and texts that share less than a passage.
    texts |= {100 + i: texts[i][:150] + "#" + texts[i][150:] for i in range(40)}
    texts |= {200 + i: texts[i][:170] + "##" + texts[i][175:290] + "\0" for i in range(0, 40, 4)}
    texts |= {300 + i: letters(60) + texts[i][200:290] + letters(60) for i in range(40)} | {400: "ab" * 200, 401: "\0" * 300}
    places = []
    for doc, text in texts.items():
        at, gram, _ = find_anchors(np.frombuffer(text.encode(), np.uint8), 100)
        places += [(g, doc, a, max(a - 68, 0), text[max(a - 68, 0):a + 100].encode()) for g, a in zip(gram.tolist(), at.tolist())]
    *numbers, around = zip(*sorted(places))
    transformed, intervals = [], repeats.common_prefix_intervals
    monkeypatch.setattr(repeats, "common_prefix_intervals", lambda data, length: transformed.append(len(data)) or intervals(data, length))
    gone = {doc: np.zeros(len(text), bool) for doc, text in texts.items()}
    for doc, start, end in zip(*repeats.repeated_around(*(np.array(n) for n in numbers), around, 100)):
        gone[doc][start:end] = True
    left = {doc: bytes(np.frombuffer(text.encode(), np.uint8)[~gone[doc]]) for doc, text in texts.items()}
    assert left == {doc: kept for doc, (kept, _) in plain(texts).items()}
    assert 0 < sum(transformed) < sum(map(len, around)) / 3


def test_anchors_do_not_depend_on_blocks():
    rng = np.random.default_rng(13)
    data = np.concatenate([rng.integers(0, 4, 3000), np.zeros(500, int), np.tile(rng.integers(0, 9, 40), 20)]).astype(np.uint8)
    whole = set(zip(*(c.tolist() for c in find_anchors(data, 100))))
    for block in (1, 70, 1000):
        assert set(zip(*(c.tolist() for c in find_anchors(data, 100, block)))) == whole


def test_texts_that_hold_an_anchor():
    rng = np.random.default_rng(15)
    texts = [rng.integers(0, 4, int(n)).astype(np.uint8) for n in [0, 5, *rng.integers(0, 9000, 60), 0]]
    texts[20][40:240] = texts[50][-200:] = texts[9][:200] = rng.integers(0, 4, 200)
    grams = [set(find_anchors(t, 100)[1].tolist()) for t in texts]
    shared = grams[20] & grams[50] & grams[9]
    found = texts_holding(np.concatenate(texts), np.cumsum([len(t) for t in texts]), np.array(sorted(shared)))
    assert shared and found.tolist() == [9, 20, 50]
    assert not len(texts_holding(np.zeros(0, np.uint8), np.zeros(0, int), np.array([1])))
