"""Cell parsing: numbers, dates, sides and Unicode white space."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from venuelens.functions.labels import compact_count, compact_money, indonesian_number
from venuelens.functions.parse import normalize_side, plain_decimal, sheet_timestamp
from venuelens.functions.rates import card_rate_band, game_rate_band, payout_rate, pct_change, severity
from venuelens.functions.text import normalize_key, slug, strip_ws


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_plain_decimal(spark):
    vals = ["12", " 12.0 ", "1,234", "1.000", "n/a", "", None, "inf", "-3.5", "+7", "0,066", "1e3"]
    got = [None if x is None else float(x) for x in _one_col(spark, vals, plain_decimal)]
    assert got == [12, 12, 0, 1, 0, 0, 0, 0, -3.5, 7, 0, 0]


def test_sheet_timestamp(spark):
    vals = ["2024-03-05", "2024-03-05 00:00:00", " 03/05/2024 ", "45356", "-", None, "2023-02-30", "13/01/2024", "45356.5"]
    got = _one_col(spark, vals, sheet_timestamp)
    d = dt.datetime(2024, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None]
    frac = _one_col(spark, ["45356.5", "03/05/2024 10:11:12"], lambda c: sheet_timestamp(c, True, True))
    assert frac == [dt.datetime(2024, 3, 5, 12), dt.datetime(2024, 3, 5, 10, 11, 12)]


def test_sides_and_white_space(spark):
    assert _one_col(spark, ["1.0", " 2 ", "", None, "3.00", "1.5"], normalize_side) == ["1", "2", None, None, "3", "1.5"]
    # Tab and no-break space around the text are removed; inner spaces stay.
    assert _one_col(spark, ["\tQRIS\u00a0", " Debit BCA "], strip_ws) == ["QRIS", "Debit BCA"]
    assert _one_col(spark, ["\u00a0Debit/Card "], normalize_key) == ["debit/card"]
    assert _one_col(spark, ["Debit/Card", "e-wallet ovo"], slug) == ["debit_card", "e_wallet_ovo"]


def test_rates_and_bands(spark):
    df = spark.createDataFrame([(1.0, 32.0), (90.0, 0.0), (30.0, 1.0), (40.0, 1.0), (55.0, 1.0), (40.5, 1.0)], "t double, c double")
    rows = df.select(
        payout_rate("t", "c").alias("r"),
        game_rate_band(payout_rate("t", "c")).alias("g"),
        card_rate_band(payout_rate("t", "c")).alias("k"),
        severity(payout_rate("t", "c")).alias("s"),
    ).collect()
    assert [r.r for r in rows] == [0.0313, 0.0, 30.0, 40.0, 55.0, 40.5]
    assert [r.g for r in rows] == ["Low", "Low", "Medium", "Medium", "High", "High"]
    assert [r.k for r in rows] == ["Low", "Low", "Medium", "Medium", "Unbanded", "Unbanded"]
    assert [r.s for r in rows] == ["Normal", "Normal", "Normal", "Medium", "High", "High"]


def test_pct_change(spark):
    df = spark.createDataFrame([(110.0, 100.0), (5.0, 0.0), (0.0, 0.0), (5.0, None), (10.0, -5.0)], "c double, p double")
    got = [r.x for r in df.select(pct_change("c", "p").alias("x")).collect()]
    assert got[0] == pytest.approx(10.0)
    assert got[1:] == [100.0, None, None, -300.0]


def test_labels(spark):
    df = spark.createDataFrame([(1150.0,), (1234567.5,), (-5000.0,), (2.5e9,), (12.0,)], "g double")
    rows = df.select(compact_money("g").alias("m"), compact_count("g").alias("q"), indonesian_number("g").alias("i")).collect()
    assert [r.m for r in rows] == ["Rp1K", "Rp1.2M", "Rp-5000", "Rp2.5B", "Rp12"]
    assert [r.q for r in rows] == ["1.2K", "1.2M", "-5000", "2500.0M", "12"]
    assert rows[1].i == "1.234.567,5"


def test_day_chunks_cover_the_range_once():
    from venuelens.sources.tables import day_chunk_predicates

    chunks = day_chunk_predicates("business_date", "2024-01-01", "2024-01-10", 3)
    assert len(chunks) == 3
    assert chunks[0].startswith("business_date >= TIMESTAMP '2024-01-01 00:00:00'")
    assert chunks[-1].endswith("< TIMESTAMP '2024-01-11 00:00:00'")
    for a, b in zip(chunks, chunks[1:]):
        assert a.split("< ")[1] == b.split(">= ")[1].split(" AND")[0]
    assert day_chunk_predicates("d", "2024-01-02", "2024-01-01", 4) == []
    assert len(day_chunk_predicates("d", "2024-01-01", "2024-01-02", 8)) == 2
