"""The daily reconciliation on a four-day range with an empty day and undated bank rows."""

import datetime as dt

from pyspark.sql import functions as F

from venuelens.operators import reconciliation as R


def _frames(spark):
    # Made-up POS lines and settlements for the test.
    pos = spark.createDataFrame(
        [
            ("2024-01-01 10:00:00", "01-Ticketing", 100),
            ("2024-01-01 23:59:59", "02-Food", 50),
            ("2024-01-03 09:00:00", "01-Ticketing", 200),
            ("2024-01-05 00:00:00", "01-Ticketing", 999),
        ],
        "ts string, category string, amt int",
    ).select(
        F.to_timestamp_ntz("ts").alias("business_date"),
        "category",
        F.col("amt").cast("decimal(18,2)").alias("gross_sales_all_incl"),
    )
    settle = spark.createDataFrame(
        [("bca", 1, "2024-01-01", 120), ("bca", 2, "2024-01-02", 30), ("bca", 3, None, 77),
         ("bri", 4, "2024-01-01", 30), ("bri", 5, "2024-01-03", 150)],
        "bank string, trx_id long, d string, amt int",
    ).select("bank", "trx_id", F.to_date("d").alias("settle_date"), F.col("amt").cast("decimal(18,2)").alias("amount"))
    return pos, settle


def test_daily_and_totals(spark):
    pos, settle = _frames(spark)
    recon = R.reconcile_daily(spark, pos, settle, "2024-01-01", "2024-01-04")
    rows = {r.day: (r.pos, r.bca, r.bri, r.bank_total, r.difference, r.shortfall) for r in recon.collect()}
    assert rows == {
        dt.date(2024, 1, 1): (150, 120, 30, 150, 0, False),
        dt.date(2024, 1, 2): (0, 30, 0, 30, 30, False),
        dt.date(2024, 1, 3): (200, 0, 150, 150, -50, True),
        dt.date(2024, 1, 4): (0, 0, 0, 0, 0, False),
    }
    t = R.reconciliation_totals(recon).collect()[0]
    assert (t.pos, t.bca, t.bri, t.bank_total, t.difference, t.shortfall_days) == (350, 150, 180, 330, -20, 1)


def test_reversed_range_is_empty(spark):
    pos, settle = _frames(spark)
    recon = R.reconcile_daily(spark, pos, settle, "2024-01-04", "2024-01-01")
    assert recon.count() == 0
    t = R.reconciliation_totals(recon).collect()[0]
    assert (t.pos, t.shortfall_days) == (0, 0)


def test_fill_calendar(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 2), 5.0, 1.0), (dt.date(2024, 2, 1), 9.0, 1.0)], "day date, gross_amount double, item_qty double"
    )
    out = {r.day: r.gross_amount for r in R.fill_calendar(spark, daily, "2024-01-01", "2024-01-03").collect()}
    assert out == {dt.date(2024, 1, 1): 0.0, dt.date(2024, 1, 2): 5.0, dt.date(2024, 1, 3): 0.0}


def test_fill_calendar_reversed_range_is_empty(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 2), 5.0, 1.0)], "day date, gross_amount double, item_qty double")
    assert R.fill_calendar(spark, daily, "2024-01-03", "2024-01-01").count() == 0


def test_month_summary_keeps_empty_months(spark):
    pos, settle = _frames(spark)
    recon = R.reconcile_daily(spark, pos, settle, "2023-12-01", "2024-02-29")
    months = {r.month: (r.pos, r.shortfall_days) for r in R.reconciliation_month_summary(recon).collect()}
    # January now includes the 5th (POS 999, nothing settled), a second shortfall day.
    assert months == {dt.date(2023, 12, 1): (0, 0), dt.date(2024, 1, 1): (1349, 2), dt.date(2024, 2, 1): (0, 0)}


def test_every_feed_counts(spark):
    # Made-up takings and settlements of three banks on one day.
    pos = spark.sql("SELECT timestamp_ntz'2024-01-01 10:00:00' AS business_date, 100.0 AS gross_sales_all_incl")
    settled = spark.sql("SELECT bank, date'2024-01-01' AS settle_date, amount FROM VALUES ('a', 10.0), ('b', 20.0), ('c', 30.0) AS t(bank, amount)")
    row = R.reconcile_daily(spark, pos, settled, "2024-01-01", "2024-01-01", banks=["a", "b", "c"])
    assert row.select("a", "b", "c", "bank_total", "difference").first() == (10.0, 20.0, 30.0, 60.0, -40.0)
    assert R.reconciliation_totals(row).first()["c"] == 30.0
