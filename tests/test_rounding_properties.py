"""Exact rounding helpers agree with Python's Decimal arithmetic on random inputs."""

import random
from decimal import ROUND_HALF_UP, Decimal

from courselake.functions.exprs import mean_half_away, pct_half_up

CENT = Decimal("0.01")


def test_percent_matches_decimal(spark):
    rnd = random.Random(11)
    pairs = []
    for _ in range(2000):
        d = rnd.choice([1, 2, 3, 6, 7, 8, 16, 40, 400, 4000, rnd.randint(1, 10**6)])
        pairs.append((rnd.randint(0, d), d))
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    want = [(Decimal(100 * n) / Decimal(d)).quantize(CENT, ROUND_HALF_UP) for n, d in pairs]
    assert got == want


def test_mean_matches_decimal(spark):
    rnd = random.Random(12)
    rows = []
    for _ in range(2000):
        k = rnd.choice([1, 2, 4, 8, 3, 7, rnd.randint(1, 5000)])
        # a sum of k scores between -1.00 and 999.99, in cents
        total = sum(rnd.randint(-100, 99999) for _ in range(min(k, 20))) * (k // min(k, 20))
        rows.append((Decimal(total) / 100, k))
    df = spark.createDataFrame(rows, "s decimal(20,2), n long")
    got = [r[0] for r in df.select(mean_half_away("s", "n", dtype="decimal(10,2)")).collect()]
    # ROUND_HALF_UP in Decimal rounds ties away from zero, like the helper
    want = [(s / n).quantize(CENT, ROUND_HALF_UP) for s, n in rows]
    assert got == want
