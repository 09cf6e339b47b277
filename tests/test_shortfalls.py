"""Causes of the daily gap between takings and settlements, on small feeds made up for these tests."""

import datetime as dt
import re
from decimal import Decimal

from venuelens.config import DEFAULT_BANK_FEEDS, POS_FEED
from venuelens.operators.feeds import shortfall_causes
from venuelens.plans import jobs


def write_feeds(spark, folder: str) -> None:
    """Lines (id, day, tender, amount) and settlements (id, day settled, day made, amount); equal rows but for the id are copies."""
    lines = [
        (1, 2, " CASH ", 10), (2, 2, " CASH ", 10), (2, 2, " CASH ", 10), (3, 2, "Cash", 5), (4, 2, "card", 7), (5, 2, None, 1),
        (6, 2, "cash", None), (7, None, "cash", 50), (8, None, "cash", 50), (9, 9, "cash", 60), (10, 3, "card", 8), (11, 3, "card", 8),
        (None, 3, "cash", 4), (None, 3, "cash", 4),
    ]
    pos = [(i, n and dt.datetime(2024, 3, n, 12), tender, amount and Decimal(amount)) for i, n, tender, amount in lines]
    bca = [
        (1, 2, 1, 7), (2, 3, 2, 9), (3, 3, 2, 9), (4, None, 3, 2), (5, 3, None, 3), (6, 9, 3, 20), (7, 9, 8, 70), (8, None, None, 1), (9, 2, 2, None), (3, 3, 2, 9),
    ]
    settled = [(i, s and dt.date(2024, 3, s), m and dt.datetime(2024, 3, m, 23), amount and Decimal(amount)) for i, s, m, amount in bca]
    tables = {
        "pos_sales": (pos, "row_id long, business_date timestamp_ntz, tender string, gross_sales_all_incl decimal(18,2)"),
        "bca_transactions": (settled, "trx_id long, process_effective_date date, trx_datetime timestamp_ntz, gross_amount decimal(18,2)"),
        "bri_transactions": ([(1, dt.date(2024, 3, 3), Decimal(6))], "trx_id long, tgl_trx date, amt_trx decimal(18,2)"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_causes_of_odd_feeds(spark, scratch):
    """Copies count once, rows without an id or with a repeated one stay, and undated rows and other days don't count."""
    write_feeds(spark, scratch)
    got = jobs.shortfall_causes_job(spark, scratch, "2024-03-02", "2024-03-04", f"{scratch}/out")
    # Day of March: difference, repeats, cash, timing, unexplained.
    assert {row.day.day: tuple(row)[1:] for row in got.collect()} == {2: (-36, -20, -15, -2, 1), 3: (12, 10, -8, -10, 20), 4: (0, 0, 0, 0, 0)}


def test_only_cash_lines_are_searched_for_copies_and_settlements_read_once(spark, scratch):
    write_feeds(spark, scratch)
    pos, timed = (spark.read.parquet(f"{scratch}/{feed.table}.parquet") for feed in (POS_FEED, DEFAULT_BANK_FEEDS[0]))
    daily = spark.range(3).selectExpr("date_add(date'2024-03-02', int(id)) as day", "double(id) as difference")
    repeats = daily.selectExpr("'pos' as feed", "day", "difference as amount")
    causes = shortfall_causes(daily, repeats, pos, timed, POS_FEED, DEFAULT_BANK_FEEDS[0], "trx_datetime")
    plan = causes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("] parquet") == 2
    assert re.search(r"Window \[rank\(row_id.*Filter .*= cash", plan, re.DOTALL)
