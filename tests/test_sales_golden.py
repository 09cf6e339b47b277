"""Hand-derived answers for the sales rules on a small table that covers the odd cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from venuelens.operators import sales as S

T, C = "01-Ticketing", "TC01-Ticket Cartenz"

# Made-up POS lines for the test; gross is text so that "free" exercises the raw-gross rule.
ROWS = [
    (1, "2024-01-05", T, "Weekday 2 Jam", "100000", "1", "Cash", "Tiket Bermain - 2 Jam", "WALK IN"),
    (2, "2024-01-05", C, "Blibli Web 3jam", "150000", "2", " QRIS ", "Tiket Bermain - 3 Jam", "BLIBLI"),
    (3, "2024-01-06", T, "Tiket Companion 1", "20000", "1", "QRIS", "Tiket Pendamping - 1 Orang", "TIKET.COM"),
    (4, "2024-01-06", T, "Website 2 Comp", "40000", "1", None, "Tiket Pendamping - 2 Orang", "WEBSITE"),
    (5, "2024-03-02", T, "Skye 12 Jam", "90000", "1", "Debit/Card", "Tiket Bermain - 2 Jam", "KAOS KAKI"),
    (6, "2024-03-02", T, "2 Jam Sock m ", "15000", "1", "Cash", None, "KAOS KAKI"),
    (7, "2024-03-02", T, "Sock S", "0", "1", "Cash", "drop", "drop"),
    (8, "2024-03-02", T, "Sock XS", None, "1", "Cash", "drop", "drop"),
    (9, "2024-03-03", T, "Sock L", "free", "1", "Cash", None, "KAOS KAKI"),
    (10, "2024-03-03", T, "Sock XL", "15000", "1", "Cash", "drop", "drop"),
    (11, "2024-03-03", "02-Food", "2 Jam", "10000", "1", "Cash", "drop", "drop"),
    (12, None, T, "3 Jam", "50000", "1", "Cash", "Tiket Bermain - 3 Jam", "WALK IN"),
    (13, "2024-03-03", T, "Promo 2 Jam", "0", "1", "Cash", "Tiket Bermain - 2 Jam", "WALK IN"),
    (14, "2024-03-03", T, "Kid's", "-5000", "-1", "Cash", None, "KAOS KAKI"),
    (15, "2024-03-03", T, "Blibli Voucher", "30000", "1", "Cash", "drop", "drop"),
]


@pytest.fixture(scope="module")
def sales(spark):
    df = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in ROWS],
        "row_id long, bd string, category string, item string, gross_amount string, item_qty string, tender string",
    )
    df = df.withColumn("business_date", F.to_timestamp_ntz(F.col("bd"))).drop("bd")
    df = df.withColumn("net_sales", F.col("gross_amount"))
    return S.prepare_sales(df).cache()


def test_classification(sales):
    got = {r.row_id: (r.ticket_type, r.channel) for r in sales.collect()}
    want = {r[0]: (r[7], r[8]) for r in ROWS if r[8] != "drop"}
    assert got == want


def test_kpis(sales):
    k = S.sales_kpis(sales).collect()[0]
    assert k.transactions == 10
    assert k.total_gross == 460000
    assert k.avg_per_transaction == 46000
    assert k.total_quantity == 9
    assert k.discount == 0 and k.tax == 0


def test_monthly_and_breakdowns(sales):
    monthly = {r.month_label: r.gross_amount for r in S.sales_monthly(sales).collect()}
    assert monthly == {"2024-01": 310000, "2024-03": 100000}
    tt = {r.ticket_type: r.gross_amount for r in S.sales_by_ticket_type(sales).collect()}
    assert tt == {
        "Tiket Bermain - 2 Jam": 190000,
        "Tiket Bermain - 3 Jam": 200000,
        "Tiket Pendamping - 1 Orang": 20000,
        "Tiket Pendamping - 2 Orang": 40000,
    }
    ch = {r.channel: (r.lines, r.gross_amount) for r in S.sales_by_channel(sales).collect()}
    assert ch == {
        "WALK IN": (3, 150000),
        "BLIBLI": (1, 150000),
        "KAOS KAKI": (4, 100000),
        "WEBSITE": (1, 40000),
        "TIKET.COM": (1, 20000),
    }
    tender = {r.tender: (r.slug, r.gross_amount) for r in S.sales_by_tender(sales).collect()}
    assert tender == {"QRIS": ("qris", 170000), "Cash": ("cash", 160000), "Debit/Card": ("debit_card", 90000)}
    wd = {r.weekday: (r.net_sales, r.lines) for r in S.sales_by_weekday(sales).collect()}
    assert wd == {"Friday": (250000, 2), "Saturday": (165000, 4), "Sunday": (-5000, 3)}


def test_month_comparisons(sales):
    latest = S.compare_latest_months(sales).collect()
    assert len(latest) == 1
    r = latest[0]
    assert r.label == "2024-03 vs 2024-01"
    assert r.gross_change_pct == pytest.approx(-67.74, abs=0.01)
    assert r.trend == "Trending down this period"
    prev = {x.month: x for x in S.compare_previous_month(sales).collect()}
    march = prev[dt.date(2024, 3, 1)]
    assert march.prev_gross is None and march.gross_change_pct is None and march.trend is None


def test_single_month_uses_all_lines(sales):
    one = sales.where(F.col("business_date").isNull() | (F.col("business_date") < F.lit("2024-02-01").cast("timestamp_ntz")))
    r = S.compare_latest_months(one).collect()[0]
    assert r.cur_month == dt.date(2024, 1, 1)
    assert r.prev_month is None and r.label is None and r.gross_change_pct is None
    assert r.gross == 360000  # January's 310000 plus the undated 50000


def test_no_lines_no_row(sales):
    assert S.compare_latest_months(sales.limit(0)).count() == 0
    k = S.sales_kpis(sales.limit(0)).collect()[0]
    assert (k.total_gross, k.transactions, k.avg_per_transaction) == (0, 0, 0)


def test_busiest_and_preview(sales):
    top = [(r.rank, r.weekday) for r in S.busiest_days(S.sales_by_weekday(sales)).collect()]
    assert top == [(1, "Friday"), (2, "Saturday"), (3, "Sunday")]
    prev = S.preview_sales(sales, 3).collect()
    assert [(r.position, r.row_id) for r in prev] == [(1, 1), (2, 2), (3, 3)]


def test_reports_from_base_equal_reports_from_lines(sales):
    base = S.sales_base(sales)
    for report in (S.sales_kpis, S.sales_daily, S.sales_monthly, S.sales_by_ticket_type, S.sales_by_channel,
                   S.sales_by_tender, S.sales_by_weekday, S.compare_latest_months, S.compare_previous_month):
        a, b = report(sales), report(base)
        assert a.columns == b.columns
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str), report.__name__


# Made-up item texts exercising Unicode white space, word boundaries and pattern order.
ITEMS = [
    ("Tiket 2\u00a0Jam", False, "Tiket Bermain - 2 Jam", "WALK IN"),
    ("Tiket Companion 1", False, "Tiket Pendamping - 1 Orang", "TIKET.COM"),
    ("Sock\u00a0M", True, None, "KAOS KAKI"),
    ("\tSock m\u00a0", True, None, "KAOS KAKI"),
    ("Sock_M", False, None, None),
    ("Grip s", True, None, "KAOS KAKI"),
    ("SOCK XXS", True, None, "KAOS KAKI"),
    ("ticketcom 3 jam", False, "Tiket Bermain - 3 Jam", "TIKET.COM"),
    ("Website 12 jam", False, "Tiket Bermain - 2 Jam", "WEBSITE"),
    ("companion1", False, "Tiket Pendamping - 1 Orang", "WALK IN"),
    ("Marshall 2 Comp", False, "Tiket Pendamping - 2 Orang", "KAOS KAKI"),
    ("3 jam 2 comp", False, "Tiket Bermain - 3 Jam", "WALK IN"),
    (None, False, None, None),
]


def test_item_rules(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(ITEMS)], "row_id long, item string")
    got = {r.row_id: (r.is_merchandise, r.ticket_type, r.channel) for r in S.classify_items(df).collect()}
    for i, (_, merch, ticket, channel) in enumerate(ITEMS):
        assert got[i] == (merch, ticket, channel), ITEMS[i][0]
