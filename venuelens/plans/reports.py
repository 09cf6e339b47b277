"""Report bundles: every table one dashboard view shows, as lazy DataFrames.

A bundle is built without running anything; each table is computed when it
is written or collected. Tables that only a month slice or a store slice
changes are separated from those computed over all cleaned rows, as in the
views: the month list and the month-over-month comparison always see every
month.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from venuelens.config import DEFAULT_SALES_RULES, SalesRules
from venuelens.functions.rates import game_rate_band
from venuelens.operators import leak as L
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.sources import tables as T


@dataclass(frozen=True)
class SalesReport:
    lines: DataFrame
    kpis: DataFrame
    daily: DataFrame
    monthly: DataFrame
    by_ticket_type: DataFrame
    by_channel: DataFrame
    by_tender: DataFrame
    by_weekday: DataFrame
    busiest_days: DataFrame
    preview: DataFrame
    available_months: DataFrame
    latest_months: DataFrame
    previous_month: DataFrame


def sales_report(pos: DataFrame, start, end, month: str | None = None, rules: SalesRules = DEFAULT_SALES_RULES) -> SalesReport:
    """The sales view for POS lines of start..end, optionally sliced to one month."""
    cleaned = S.prepare_sales(T.scan_sales_range(pos, start, end), rules)
    sliced = S.filter_month(cleaned, month)
    weekday = S.sales_by_weekday(sliced)
    months = S.sales_monthly(cleaned).select("month", "month_label")
    return SalesReport(
        lines=sliced,
        kpis=S.sales_kpis(sliced),
        daily=S.sales_daily(sliced),
        monthly=S.sales_monthly(sliced),
        by_ticket_type=S.sales_by_ticket_type(sliced),
        by_channel=S.sales_by_channel(sliced),
        by_tender=S.sales_by_tender(sliced),
        by_weekday=weekday,
        busiest_days=S.busiest_days(weekday),
        preview=S.preview_sales(sliced),
        available_months=months,
        latest_months=S.compare_latest_months(cleaned),
        previous_month=S.compare_previous_month(cleaned),
    )


@dataclass(frozen=True)
class ReconciliationReport:
    daily: DataFrame
    totals: DataFrame


def reconciliation_report(spark: SparkSession, tables_dir: str, start, end) -> ReconciliationReport:
    """Daily POS takings against both banks for start..end, with totals."""
    pos = T.read_table(spark, tables_dir, "pos_sales")
    daily = R.reconcile_daily(spark, pos, T.scan_settlements(spark, tables_dir, start, end), start, end)
    return ReconciliationReport(daily=daily, totals=R.reconciliation_totals(daily))


@dataclass(frozen=True)
class MachineReport:
    by_side: DataFrame
    by_machine: DataFrame
    daily: DataFrame
    kpis: DataFrame
    top_machines: DataFrame
    game_bands: DataFrame
    available_months: DataFrame
    available_values: DataFrame
    joined_leak: DataFrame | None
    leak_by_machine: DataFrame | None
    watchlist_by_machine: DataFrame | None
    watchlist_by_side: DataFrame | None
    urgent: DataFrame | None
    card_bands: DataFrame | None
    kpis_with_leak: DataFrame | None


def machine_report(
    log_raw: DataFrame,
    leak_raw: DataFrame | None = None,
    month: str | None = None,
    store: str | None = None,
    game_types: Iterable[str] | None = None,
    urgent_n: int = 15,
) -> MachineReport:
    """The machine-rate view for one slice; leak tables appear when leak rows are given.

    Leak has no date or store, so the slice narrows the log but never the leak.
    """
    log = M.prepare_machine_log(log_raw)
    sliced = M.filter_machine_slice(log, month, store, game_types)
    by_side = M.rate_by_side(sliced)
    by_machine = M.rate_by_machine(sliced)
    months = log.where(log["month"].isNotNull()).select("month").distinct()
    leak_tables: dict[str, DataFrame | None] = dict.fromkeys(
        ["joined_leak", "leak_by_machine", "watchlist_by_machine", "watchlist_by_side", "urgent", "card_bands", "kpis_with_leak"]
    )
    if leak_raw is not None:
        leak = L.prepare_leak(leak_raw)
        joined = L.join_leak(sliced, leak)
        card = L.leak_rate_by_machine(joined)
        watch = L.watchlist_by_machine(by_machine, card)
        leak_tables.update(
            joined_leak=joined,
            leak_by_machine=card,
            watchlist_by_machine=watch,
            watchlist_by_side=L.watchlist_by_side(by_side, joined),
            urgent=L.urgent_machines(watch, urgent_n),
            card_bands=L.card_rate_bands(card),
            kpis_with_leak=L.rate_kpis_with_leak(sliced, leak),
        )
    return MachineReport(
        by_side=by_side.withColumn("band", game_rate_band("rate")),
        by_machine=by_machine,
        daily=M.rate_daily(sliced),
        kpis=M.rate_kpis(sliced),
        top_machines=M.top_machines(by_machine),
        game_bands=M.ranked_rate_bands(by_machine),
        available_months=months,
        available_values=M.available_values(log),
        **leak_tables,
    )
