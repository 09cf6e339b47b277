"""Relations that must hold between reports over the whole tables, whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from venuelens.operators import leak as L
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.sources import tables as T


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return S.prepare_sales(T.read_table(spark, sf001, "pos_sales"))


def test_sales_breakdowns_add_up(lines):
    k = S.sales_kpis(lines).collect()[0]
    ch = S.sales_by_channel(lines).agg(F.sum("gross_amount").alias("g"), F.sum("lines").alias("n")).collect()[0]
    assert ch.g == pytest.approx(k.total_gross) and ch.n == k.transactions
    tt = S.sales_by_ticket_type(lines).agg(F.sum("gross_amount")).collect()[0][0]
    merch = lines.where(F.col("ticket_type").isNull()).agg(F.sum("gross_amount")).collect()[0][0]
    assert float(tt) + float(merch) == pytest.approx(k.total_gross)


def test_result_does_not_depend_on_partitioning(spark, sf001, lines):
    pos = T.read_table(spark, sf001, "pos_sales")
    shuffled = S.prepare_sales(pos.repartition(7, "item").sortWithinPartitions(F.desc("row_id")))
    assert lines.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(lines).count() == 0


def test_reconciliation_has_one_row_per_day(spark, sf001):
    recon = R.reconcile_daily(
        spark, T.read_table(spark, sf001, "pos_sales"), T.scan_settlements(spark, sf001, "2024-01-01", "2024-12-31"),
        "2024-01-01", "2024-12-31",
    )
    assert recon.count() == recon.select("day").distinct().count() == 366
    bad = recon.where((F.abs(F.col("bank_total") - F.col("bca") - F.col("bri")) > 1e-6)
                      | (F.abs(F.col("difference") - F.col("bank_total") + F.col("pos")) > 1e-6))
    assert bad.count() == 0


def test_machine_sums_roll_up(spark, sf001):
    log = M.prepare_machine_log(T.read_table(spark, sf001, "machine_log"))
    sides = M.rate_by_side(log).groupBy("machine_name").agg(F.sum("ticket_out").alias("t"), F.sum("coin_in").alias("c"))
    machines = M.rate_by_machine(log).select("machine_name", "ticket_out", "coin_in")
    joined = sides.join(machines, sides.machine_name.eqNullSafe(machines.machine_name))
    assert joined.where((F.abs(F.col("t") - F.col("ticket_out")) > 1e-6) | (F.abs(F.col("c") - F.col("coin_in")) > 1e-6)).count() == 0
    assert joined.count() == machines.count()
    leak = L.prepare_leak(T.read_table(spark, sf001, "card_leak"))
    assert L.join_leak(log, leak).count() == leak.count()
