"""Report bundles build lazily and agree with the single reports."""

import os

from venuelens.operators import leak as L
from venuelens.operators import machines as M
from venuelens.plans import reports
from venuelens.sources import tables as T


def test_bundles(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    pos = T.read_table(spark, tables, "pos_sales")
    sales = reports.sales_report(pos, "2023-01-01", "2025-06-30", month="2024-03")
    assert sales.kpis.collect()[0].transactions == sales.lines.count()
    assert sales.available_months.count() >= sales.monthly.count() == 1
    recon = reports.reconciliation_report(spark, tables, "2024-01-01", "2024-01-31")
    assert recon.daily.count() == 31
    log = T.read_table(spark, tables, "machine_log")
    leak = T.read_table(spark, tables, "card_leak")
    machines = reports.machine_report(log, leak)
    assert machines.by_side.count() == M.rate_by_side(M.prepare_machine_log(log)).count()
    assert machines.joined_leak.count() == L.prepare_leak(leak).count()
    assert machines.urgent.count() <= 15
