from unittest import mock

import numpy as np
import pytest
import xxhash

from courselake.llm import simhash_neardup as near
from courselake.llm.components import connected_components
from courselake.llm.simhash_codes import simhash


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_components(codes):
    """Smallest id reachable through codes within 3 bits, by repeated scanning."""
    label = {i: i for i in codes}
    while True:
        new = {i: min(label[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("text", ["", None, "One", "one two", "A b C d e", "x " * 500, "É é Ǆ a b\x0bc d", "w%d " * 3])
def test_fingerprint_equals_the_plain_definition(text):
    assert simhash(text) == plain_simhash(text)


def test_every_partition_plan_finds_all_links():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 300).astype(np.uint64)
    for total in (10, 10**6, 10**10, 10**13):
        plan = near.plan_partitions(codes, total, 3)
        for _ in range(300):
            changed = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any((changed & p.mask).bit_count() <= p.threshold for p in plan)
    assert len(near.plan_partitions(codes, 10**4, 3)) > len(near.plan_partitions(codes, 10**11, 3))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = " ".join(f"w{k}" for k in rng.integers(0, 50, 400)).split()
    texts = {1000 + i: " ".join(w if rng.random() > 0.002 * (i % 5) else f"n{i}" for w in base) for i in range(60)}
    texts |= {i: " ".join(f"r{k}" for k in rng.integers(0, 500, 30)) for i in range(40)}
    texts |= {200: "", 201: None, 202: " \n", 203: texts[5], 204: "long " * 50_000}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, code int")
    got = {r[0]: (r[1], r[2]) for r in near.simhash_groups(docs).collect()}
    codes = {i: plain_simhash(t) if i != 204 else simhash(t) for i, t in texts.items()}
    want = plain_components(codes)
    assert got == {i: (f"{codes[i]:016x}", want[i]) for i in texts}
    assert len({c for _, c in got.values()}) < len(texts) - 10


def test_groups_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "x y z")], "doc_id long, text string")
    assert sorted(r[2] or -1 for r in near.simhash_groups(docs).collect()) == [-1, 4, 4, 4]
    assert near.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 90)] + [(500, i) for i in range(501, 700)] + [(3, 3), (None, 4), (11, 10)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()))
    assert got == {i: 10 for i in range(10, 91)} | {i: 500 for i in range(500, 700)}


def test_a_document_without_id_links_two_others(spark):
    # Made-up fingerprints: the middle one differs by three bits from either end.
    codes = spark.createDataFrame([(1, 0b111000), (None, 0), (2, 0b000111), (3, 0b11111 << 40), (None, 0b1111 << 50)], "doc_id long, code long")
    with mock.patch.object(near, "fingerprints", lambda *_: codes):
        rows = near.simhash_groups(codes).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (2, 1), (3, 3)]
