from decimal import Decimal

from pyspark.sql import functions as F

from courselake.functions.exprs import (certificate_code, mean_half_away, pct_half_up, recommendation_score,
                                        whole_seconds_between)
from courselake.functions.ranking import global_position
from tests.builders import ts


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 5), (5, 0), (1, 200)], "n long, d long")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("0.00"), None, Decimal("0.50")]


def test_mean_rounds_half_away_from_zero_once(spark):
    # 0.01 / 2 = 0.005 -> 0.01 ; -0.01 / 2 -> -0.01 ; a mean of 0.00499975 must not round up twice
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("19.9990"), 4000),
                                (Decimal("5"), 0)], "s decimal(20,4), n long")
    got = [r[0] for r in df.select(mean_half_away("s", "n")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00"), None]


def test_whole_seconds_drop_fractions_before_subtracting(spark):
    df = spark.createDataFrame([(ts("2026-01-01 00:00:00.900000"), ts("2026-01-01 00:00:01.100000")),
                                (ts("2026-03-29 00:59:59.999999"), ts("2026-03-29 03:00:00"))],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_seconds_between("a", "b")).collect()]
    assert got == [1, 7201]


def test_certificate_code_keeps_last_five_digits(spark):
    df = spark.createDataFrame([(7,), (1234567,), (100000,)], "id long")
    got = [r[0] for r in df.select(certificate_code("id")).collect()]
    assert got == ["CERT-00007", "CERT-34567", "CERT-00000"]


def test_recommendation_score(spark):
    df = spark.createDataFrame([(0,), (1,), (3,), (2,)], "p long")
    got = [r[0] for r in df.select(recommendation_score("p")).collect()]
    assert got == [Decimal("0.5000"), Decimal("0.7500"), Decimal("0.8750"), Decimal("0.8333")]


def test_global_position_matches_a_single_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = global_position(df, [F.desc("g"), "k"], partitions=7).collect()
    expect = sorted(((r.g, r.k) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r.position)
    assert [(r.g, r.k) for r in got] == expect
    assert [r.position for r in got] == list(range(1, 5001))


def test_utc_instant_ignores_the_session_zone(spark):
    from courselake.functions.exprs import utc_instant
    df = spark.createDataFrame([(ts("2026-03-29 01:30:00.250000"),)], "a timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = df.select(F.unix_micros(utc_instant("a"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 1774747800250000


def test_percent_text_rounds_the_nearest_double_for_every_score(spark):
    from courselake.functions.exprs import percent_text
    scores = [Decimal(i) / 100 for i in range(0, 100000)]
    df = spark.createDataFrame([(v,) for v in scores], "s decimal(5,2)")
    got = [r[0] for r in df.select(percent_text("s")).collect()]
    assert got == [f"{float(v):.1f}%" for v in scores]
    assert got[9225] == "92.2%" and got[9235] == "92.3%"
