"""Distributed numbering agrees with a brute-force window on skewed, partly NULL groups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from venuelens.operators.ranking import numbered, paginate, top_n


def _data(spark):
    # One hot group holds most rows; some group keys are NULL; values repeat to force tie-breaks.
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot")).when(F.col("id") % 10 == 9, F.lit(None)).otherwise(
            (F.col("id") % 4).cast("string")
        ).alias("g"),
        (F.col("id") * 7919 % 97).cast("double").alias("v"),
        F.col("id"),
    ).repartition(5)


def test_numbered_matches_row_number(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = numbered(df, ["g"], order, "pos").select("id", "pos")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("want"))
    bad = got.join(want, "id").where(F.col("pos") != F.col("want")).count()
    assert bad == 0
    assert got.count() == 3000


def test_numbered_without_groups(spark):
    df = _data(spark)
    got = sorted(r.pos for r in numbered(df, [], [F.col("v").asc(), F.col("id").asc()], "pos").collect())
    assert got == list(range(1, 3001))


def test_top_n_and_paginate(spark):
    df = _data(spark)
    top = top_n(df, 5, [F.col("id").desc()]).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 2999), (2, 2998), (3, 2997), (4, 2996), (5, 2995)]
    page = paginate(df, [F.col("id").asc()], 2, 10, ["id"]).collect()
    assert [r.position for r in page] == list(range(21, 31))
    assert [r.id for r in page] == list(range(20, 30))
    assert {(r.total_rows, r.page_count) for r in page} == {(3000, 300)}
    assert paginate(df, [F.col("id").asc()], 300, 10, ["id"]).count() == 0


def test_positions_hold_on_a_million_wide_rows(spark):
    n = 1_000_000
    rows = spark.range(n).select("id", F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    order = [F.col("v").asc(), F.col("id").asc()]
    expected = rows.select("id", F.row_number().over(Window.orderBy(*order)).alias("expected"))
    got = numbered(rows, [], order)
    assert got.join(expected, "id").where("position = expected").count() == n
    page = paginate(rows, order, 30_000, 20, ["id"]).orderBy("position").collect()
    assert [row.position for row in page] == list(range(600_001, 600_021))
    assert [row.id for row in page] == [row.id for row in expected.where("expected between 600001 and 600020").orderBy("expected").collect()]
    assert paginate(rows, order, 30_000, 20, ["id"], key=["v", "id"]).orderBy("position").collect() == page


def test_parameter_checks(spark):
    import pytest

    from venuelens.operators import leak as L
    from venuelens.operators import sales as S

    df = _data(spark)
    with pytest.raises(ValueError):
        paginate(df, [F.col("id").asc()], 0, 5)
    with pytest.raises(ValueError):
        paginate(df, [F.col("id").asc()], -1, 10)
    with pytest.raises(ValueError):
        L.urgent_machines(df, 7)
    with pytest.raises(ValueError):
        S.filter_trailing_days(df, "2024-06-30", 14)
