import hashlib
import re

from pyspark.sql import functions as F

from courselake.llm import pii
from courselake.llm.common import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The definition, match by match."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


# Made-up addresses and numbers for the test.
ODD = [None, "", "a@b.co_x@y.zz é@a.b ü x.y@z-1.q.r. end@x", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.003.255", "🙂 4111 1111 1111 1111 5",
       "🙂 4111 1111 1111 1111", "4111-1111-1111-1111  4111111111111111x4111111111111111", "+1 (22) 333-4444. +12 +1234567(89", "+1+2 345 67 89",
       "5 4111111111111111", "5  4111111111111111", "0" * 16 + " " + "0" * 20, "a" * 3000 + "@b.c", "9" * 3000, "@a.b c@ @@ a@b..c"]


def test_patterns_equal_the_plain_definition(spark, sf001):
    docs = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)] + [(-1, "x@y.z"), (None, "q@y.z")], "doc_id long, text string")
    docs = docs.unionByName(read_table(spark, sf001, "documents").select("doc_id", "text")).withColumn("spans", F.lit(1))
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    got = pii.find_personal_data(docs).select("doc_id", pii._listed(F.filter("spans", lambda s: s["kind"] != pii.TERM)).alias("s"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((i, ",".join(plain_spans(t)))) for i, t in texts)
    assert hashlib.sha256(b"").hexdigest() in {r[0] for r in got.select(F.sha2("s", 256)).collect()}


def test_long_runs_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "a" * 2_000_000 + "@b.c"), (2, "9" * 2_000_000), (3, "+1" + "(" * 2_000_000)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii._listed(F.col("spans")).alias("s")).collect()}
    assert got == {1: "email:0:2000004", 2: "", 3: ""}


def test_words_that_give_a_person_away_are_masked(spark):
    # Made-up people and addresses for the test.
    rows = [(i, f"note {i} from Zoltan w{i}: written to zk@mail.test about v{i} the thing") for i in range(6)]
    rows += [(10 + i, f"the thing {i} of note is written to nobody from about here") for i in range(200)]
    rows += [(300, "Zoltan alone is no address"), (301, None)]
    docs = spark.createDataFrame([(*r, "src") for r in rows], "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in pii.sanitise(docs, remove_at=2.0).collect()}
    assert clean[2] == "note 2 from [NAME] w2: written to [EMAIL] about v2 the thing"
    assert {i: t for i, t in clean.items() if i >= 10} == {i: t for i, t in rows if i >= 10}
    assert pii.sanitise(docs).columns == docs.columns and pii.sanitise(docs.limit(0)).count() == 0


def test_words_far_from_addresses_seen_once_are_masked(spark, sf001):
    # A made-up company and addresses, put into stored documents.
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    chosen = {r.doc_id: r.text for r in docs.where("length(text) > 500").orderBy("doc_id").limit(12).collect()}
    told = {i: f"Quorvex {t} from p{i}x@quorvex-mail.test {t[:80]} of Quorvex." for i, t in chosen.items()}
    both = docs.where(~F.col("doc_id").isin(list(chosen))).unionByName(
        spark.createDataFrame([*told.items(), (-1, "Quorvex without an address")], docs.schema))
    clean = {r.doc_id: r.text for r in pii.sanitise(both, remove_at=2.0).where(F.col("doc_id").isin([-1, *chosen])).collect()}
    assert clean.pop(-1) == "Quorvex without an address"
    assert all(t.startswith("[NAME] ") and t.endswith(" of [NAME].") and "from [EMAIL] " in t for t in clean.values())


def test_copies_of_one_text_disclose_nothing(spark):
    # A made-up address for the test.
    rows = [(i, f"Ysolde {'x ' * 50} is at ys@mail.test {'y ' * 50} in copy") for i in range(9)] + [(100 + i, f"some {i} text") for i in range(200)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where(F.exists("spans", lambda s: s["kind"] == pii.TERM)).count() == 0


def test_a_name_is_masked_at_any_distance_from_the_address(spark):
    # A made-up name and address for the test.
    far = "some thing " * 30
    rows = [(i, f"Zoltan {far}{i} is at zk@mail.test {i} {far}by Zoltan.") for i in range(6)] + [(10 + i, f"{far}{i} is at by") for i in range(200)]
    clean = pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string"), remove_at=2.0).where("doc_id < 6").collect()
    assert {r.text for r in clean} == {f"[NAME] {far}{i} is at [EMAIL] {i} {far}by [NAME]." for i in range(6)}
