"""Physical plans: ranges reach the scan, no Python runs in the reports, the dictionary is broadcast."""

import contextlib
import io

from tests.compare import assert_same_rows
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.plans import catalog as C
from venuelens.sources import tables as T


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_range_filters_reach_the_scan(spark, sf001):
    pos = T.read_table(spark, sf001, "pos_sales")
    text = plan_text(T.scan_sales_range(pos, "2024-02-01", "2024-02-29").select("row_id"))
    assert "GreaterThanOrEqual(business_date" in text and "LessThan(business_date" in text
    assert "ReadSchema: struct<row_id:bigint,business_date:timestamp_ntz>" in text
    recon = R.reconcile_daily(spark, pos, T.scan_settlements(spark, sf001, "2024-01-01", "2024-01-31"), "2024-01-01", "2024-01-31")
    text = plan_text(recon)
    assert "GreaterThanOrEqual(process_effective_date" in text and "GreaterThanOrEqual(tgl_trx" in text
    assert "Join" not in text


def test_reports_run_without_python_and_broadcast_the_dictionary(spark, sf001):
    pos = T.read_table(spark, sf001, "pos_sales")
    text = plan_text(S.sales_by_channel(S.prepare_sales(pos)))
    assert "Python" not in text and "ArrowEval" not in text
    assert "BroadcastHashJoin" in text
    # The patterns ran once per item while the dictionary was checkpointed; the line plan has none.
    assert "RLIKE" not in text


def test_reports_scan_the_sales_once_and_run_nothing_while_planning(spark, sf001):
    jobs_before = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    for report in (C.sales_by_channel, C.sales_daily, C.sales_by_tender, C.compare_previous_month, C.compare_latest_months):
        text = plan_text(report(spark, sf001))
        assert text.count("\nLocation:") == 1 and "Join" not in text and "Python" not in text
    # Reading the schema of the table is the only job that planning may start.
    started = len(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - jobs_before
    assert started <= 5


def test_summed_reports_match_those_of_lines(spark, sf001):
    lines = C.cleaned_sales(spark, sf001)
    for report, summed in (
        (S.sales_kpis, C.sales_kpis),
        (S.sales_daily, C.sales_daily),
        (S.sales_by_tender, C.sales_by_tender),
        (S.sales_by_ticket_type, C.sales_by_ticket_type),
        (S.compare_latest_months, C.compare_latest_months),
    ):
        assert_same_rows(summed(spark, sf001), [tuple(r) for r in report(lines).collect()])


def test_machine_reports_scan_the_log_once(spark, sf001):
    assert plan_text(C.available_values(spark, sf001)).count("\nLocation:") == 1
    assert "machine_log" not in plan_text(C.watchlist_by_side(spark, sf001))
