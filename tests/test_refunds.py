"""Refunds and their sales against a walk through all lines one by one."""

import datetime as dt
import random
from decimal import Decimal

from venuelens.operators.refunds import trace_refunds
from venuelens.operators.repeats import without_repeats
from venuelens.plans import catalog as C

SCHEMA = "row_id long, outlet string, item string, gross_amount decimal(18,2), business_date timestamp_ntz"


def walk(rows) -> dict[int, int | None]:
    """The sale of each refund, by its row_id."""
    found, left = {}, {}
    for row in sorted(rows, key=lambda row: (row.business_date or dt.datetime.min, row.row_id)):
        if not row.gross_amount:
            continue
        fits = None not in (row.outlet, row.item, row.business_date)
        open_sales = left.setdefault((row.outlet, row.item.strip().lower(), abs(row.gross_amount)), []) if fits else []
        if row.gross_amount > 0:
            open_sales.append(row.row_id)
        else:
            found[row.row_id] = open_sales.pop() if open_sales else None
    return found


def test_refunds_take_the_latest_open_sale(spark):
    draw = random.Random(8)
    day = lambda: draw.choice([None, *(dt.datetime(2024, 1, d) for d in range(1, 9))])
    rows = [(i, draw.choice(["A", "a", None]), draw.choice(["Cup", " cup ", "Hat", None]), draw.choice([5, -5, -5, 7, -7, 0, None]), day()) for i in range(1500)]
    rows = [(*row[:3], None if row[3] is None else Decimal(row[3]), row[4]) for row in rows]
    sales = spark.createDataFrame(rows, SCHEMA)
    got = trace_refunds(sales.repartition(5)).collect()
    want = walk(sales.collect())
    assert len(got) == len(want) and {row.row_id: row.sale_row_id for row in got} == want
    dates = {row[0]: row[4] for row in rows}
    assert all(row.sale_date == dates.get(row.sale_row_id) for row in got)
    taken = [row.sale_row_id for row in got if row.sale_row_id is not None]
    assert len(set(taken)) == len(taken) > 100 and None in want.values()
    assert trace_refunds(sales.limit(0)).count() == 0


def test_refunds_of_the_sales_table(spark, sf001):
    refunds = C.trace_refunds(spark, sf001)
    assert [name for name, _ in refunds.dtypes] == ["row_id", "outlet", "item", "gross_amount", "sale_row_id", "sale_date"]
    lines = without_repeats(spark.read.parquet(f"{sf001}/pos_sales.parquet"), "row_id").select("row_id", "outlet", "item", "gross_amount", "business_date")
    assert {row.row_id: row.sale_row_id for row in refunds.collect()} == walk(lines.collect())
