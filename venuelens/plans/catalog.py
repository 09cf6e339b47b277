"""Named reports over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the venue tables
(``pos_sales``, ``bca_transactions``, ``bri_transactions``, ``machine_log``,
``card_leak``, ``upload_rows``), composes the operators, and returns a lazy
DataFrame with the report's columns. Keyword parameters carry the report's
choices (date range, month, slice, page) with sensible defaults.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.labels import compact_count, compact_money
from venuelens.functions.parse import sheet_timestamp
from venuelens.functions.rates import card_rate_band, game_rate_band, severity as severity_expr
from venuelens.functions.text import slug, strip_ws
from venuelens.operators import leak as L
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.operators.common import as_double
from venuelens.operators.ranking import paginate
from venuelens.sources import tables as T
from venuelens.sources import uploads as U

SALES_COLUMNS = [
    "row_id", "business_date", "outlet", "item", "category", "tender", "ticket_type", "channel",
    "gross_amount", "item_qty", "net_sales", "discount", "tax",
]


# --- Loaders -------------------------------------------------------------------


def pos_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "pos_sales")


def cleaned_sales(spark: SparkSession, tables_dir: str, place: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """prepare_sales over the whole POS table, exact decimal measures."""
    return S.prepare_sales(pos_lines(spark, tables_dir), place=place)


def _summed(spark: SparkSession, tables_dir: str, unit: str | None = None) -> DataFrame:
    """Cleaned sales summed per ticket type and channel, and per ``day`` or ``month`` when given."""
    return S.summed_sales(pos_lines(spark, tables_dir), S.by_period(unit) if unit else None)


def cleaned_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.prepare_machine_log(T.read_table(spark, tables_dir, "machine_log"))


def machine_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums per machine side and game type, written once for reports that use them more than once."""
    return M.machine_base(cleaned_log(spark, tables_dir)).checkpoint()


def cleaned_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.prepare_leak(T.read_table(spark, tables_dir, "card_leak"))


def upload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, "upload_rows")


def _sales_out(df: DataFrame) -> DataFrame:
    return as_double(df.select(*SALES_COLUMNS), "gross_amount", "item_qty", "net_sales", "discount", "tax")


# --- Sales ---------------------------------------------------------------------


def prepare_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales_out(cleaned_sales(spark, tables_dir))


def filter_ticket_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_ticket_categories(pos_lines(spark, tables_dir)).select("row_id", "category", "item")


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticketing lines with their item's labels, classified once per distinct item."""
    return S.label_lines(S.filter_ticket_categories(pos_lines(spark, tables_dir)))


def tag_merchandise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir).select(
        "row_id", "is_merchandise", F.when(F.col("is_merchandise"), F.lit("KAOS KAKI")).alias("channel")
    )


def drop_free_merchandise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_free_merchandise(_labelled(spark, tables_dir)).select("row_id", "is_merchandise", "gross_amount")


def classify_ticket_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir).where(~F.col("is_merchandise")).select("row_id", "ticket_type")


def attribute_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled(spark, tables_dir).select("row_id", "channel")


def drop_unclassified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_sales(spark, tables_dir).select("row_id", "ticket_type", "channel")


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_kpis(_summed(spark, tables_dir))


def sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_daily(_summed(spark, tables_dir, "day"))


def sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_monthly(_summed(spark, tables_dir, "month"))


def sales_by_ticket_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_by_ticket_type(_summed(spark, tables_dir))


def sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_by_channel(_summed(spark, tables_dir))


def sales_by_tender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_by_tender(S.summed_sales(pos_lines(spark, tables_dir), {"tender": strip_ws("tender")}))


def sales_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sales_by_weekday(_summed(spark, tables_dir, "day"))


def busiest_days(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return S.busiest_days(S.sales_by_weekday(_summed(spark, tables_dir, "day")), n)


def compare_previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.compare_previous_month(_summed(spark, tables_dir, "month"))


def compare_latest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.compare_latest_months(_summed(spark, tables_dir, "month"))


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    cmp = S.compare_previous_month(_summed(spark, tables_dir, "month"))
    return cmp.select("month", "gross", "prev_gross", F.col("gross_change_pct").alias("change"))


def trend_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.functions.rates import trend_label as trend

    change = pct_change(spark, tables_dir)
    c = F.col("change")
    return change.select(
        "month",
        "change",
        trend(c).alias("label"),
        F.when(c.isNotNull(), c >= 0).alias("is_up"),
        F.when(
            c.isNotNull(),
            F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", c), F.lit("%")),
        ).alias("change_text"),
    )


def preview_sales(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    cols = ["position", "row_id", "business_date", "category", "item", "ticket_type", "channel", "gross_amount", "item_qty"]
    return S.preview_sales(cleaned_sales(spark, tables_dir), n).select(*cols)


def paginate_sales(spark: SparkSession, tables_dir: str, page: int = 3, size: int = 10) -> DataFrame:
    sales = as_double(cleaned_sales(spark, tables_dir), "gross_amount")
    return paginate(sales, [F.col("row_id").asc()], page, size, ["row_id", "item", "channel", "gross_amount"], key=["row_id"])


def filter_month(spark: SparkSession, tables_dir: str, month: str | None = "2024-03") -> DataFrame:
    out = S.filter_month(cleaned_sales(spark, tables_dir), month)
    return as_double(out.select("row_id", "business_date", "gross_amount"), "gross_amount")


def filter_month_to_date(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-15") -> DataFrame:
    out = S.filter_month_to_date(cleaned_sales(spark, tables_dir), as_of)
    return as_double(out.select("row_id", "business_date", "gross_amount"), "gross_amount")


def filter_trailing_days(spark: SparkSession, tables_dir: str, as_of: str = "2024-06-30", days: int = 90) -> DataFrame:
    return S.filter_trailing_days(S.sales_daily(_summed(spark, tables_dir, "day")), as_of, days)


def fill_calendar(spark: SparkSession, tables_dir: str, start: str = "2023-12-25", end: str = "2024-01-31") -> DataFrame:
    daily = S.sales_daily(_summed(spark, tables_dir, "day"))
    return R.fill_calendar(spark, daily, start, end)


def calendar_keys_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.calendar_table(cleaned_sales(spark, tables_dir))


def normalize_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    stripped = strip_ws("tender")
    return pos_lines(spark, tables_dir).select(
        "row_id",
        stripped.alias("stripped"),
        F.lower(stripped).alias("lowered"),
        slug(stripped).alias("slug"),
    )


def compact_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = S.sales_daily_exact(_summed(spark, tables_dir, "day"))
    return daily.select("day", compact_money("gross_amount").alias("money_label"), compact_count("item_qty").alias("qty_label"))


def scan_sales_range(spark: SparkSession, tables_dir: str, start: str = "2024-02-01", end: str = "2024-02-29") -> DataFrame:
    cols = ["row_id", "business_date", "bill_no", "outlet", "item", "category", "tender",
            "gross_amount", "gross_sales_all_incl", "net_sales", "item_qty"]
    return T.scan_sales_range(pos_lines(spark, tables_dir), start, end).select(*cols)


def approx_distinct_bills_daily(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct bills per outlet and day.

    Each task builds a mergeable HyperLogLog sketch per group and only the
    sketches are shuffled. The sketches count exactly while a group is small
    and keep about 0.8% relative error (2^14 buckets) once it is large.
    """
    sales = cleaned_sales(spark, tables_dir).where(F.col("business_date").isNotNull())
    return sales.groupBy("outlet", F.to_date("business_date").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bill_no", lg_config_k)).cast("double").alias("bills"),
        F.count(F.lit(1)).alias("lines"),
    )


def available_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = _summed(spark, tables_dir, "month").select(
        F.lit("sales").alias("source"), F.trunc(F.to_date("business_date"), "month").alias("month")
    )
    log = cleaned_log(spark, tables_dir).select(F.lit("machine").alias("source"), F.col("month"))
    both = sales.unionByName(log).where(F.col("month").isNotNull()).distinct()
    return both.select("source", "month", F.date_format("month", "yyyy-MM").alias("month_label"))


# --- Reconciliation ------------------------------------------------------------


def pos_daily_totals(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    return R.pos_daily_totals(pos_lines(spark, tables_dir), start, end)


def scan_settlements(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    return T.scan_settlements(spark, tables_dir, start, end)


def bank_daily_totals(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    return R.bank_daily_totals(T.scan_settlements(spark, tables_dir, start, end))


def reconcile_daily(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    settlements = T.scan_settlements(spark, tables_dir, start, end)
    return R.reconcile_daily(spark, pos_lines(spark, tables_dir), settlements, start, end)


def reconciliation_totals(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    return R.reconciliation_totals(reconcile_daily(spark, tables_dir, start, end))


def reconciliation_month_summary(
    spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2025-06-30"
) -> DataFrame:
    return R.reconciliation_month_summary(reconcile_daily(spark, tables_dir, start, end))


# --- Machines ------------------------------------------------------------------


def drop_subtotal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = T.read_table(spark, tables_dir, "machine_log")
    return M.drop_subtotal_rows(log).select("row_id", "store", "machine_name")


def coerce_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = T.read_table(spark, tables_dir, "machine_log")
    return as_double(M.coerce_measures(log).select("row_id", "ticket_out", "coin_in"), "ticket_out", "coin_in")


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = T.read_table(spark, tables_dir, "machine_log")
    return M.coerce_dates(log).select("row_id", "billing_period")


def prepare_machine_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["row_id", "store", "machine_name", "player_side", "game_type", "billing_period", "day", "month",
            "ticket_out", "coin_in"]
    return as_double(cleaned_log(spark, tables_dir).select(*cols), "ticket_out", "coin_in")


def payout_rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.row_rates(cleaned_log(spark, tables_dir))


def rate_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rate_by_side(cleaned_log(spark, tables_dir))


def rate_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rate_by_machine(cleaned_log(spark, tables_dir))


def rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rate_daily(cleaned_log(spark, tables_dir))


def rate_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rate_kpis(cleaned_log(spark, tables_dir))


def top_machines(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return M.top_machines(M.rate_by_machine(cleaned_log(spark, tables_dir)), n)


def sort_rate_table(spark: SparkSession, tables_dir: str, by: str = "rate", descending: bool = True) -> DataFrame:
    return M.sort_rate_table(M.rate_by_side(cleaned_log(spark, tables_dir)), by, descending)


def ranked_rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranked_rate_bands(M.rate_by_machine(cleaned_log(spark, tables_dir)))


def ranked_side_bands(spark: SparkSession, tables_dir: str, by: str = "ticket_out", descending: bool = True) -> DataFrame:
    """Rate bands of machine sides, ordered within each band by a chosen measure."""
    return M.ranked_rate_bands(M.rate_by_side(cleaned_log(spark, tables_dir)), by=by, descending=descending)


def game_rate_band_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = M.rate_by_side(cleaned_log(spark, tables_dir))
    return sides.select("machine_name", "player_side", "rate", game_rate_band("rate").alias("band"))


def available_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.available_values(cleaned_log(spark, tables_dir))


def filter_machine_slice(
    spark: SparkSession,
    tables_dir: str,
    month: str | None = "2024-03",
    store: str | None = "Arena Lintang 001",
    game_types: Iterable[str] | None = ("Racing", "Pusher"),
) -> DataFrame:
    sliced = M.filter_machine_slice(cleaned_log(spark, tables_dir), month, store, game_types)
    return sliced.select("row_id", "store", "machine_name", "player_side", "game_type", "day")


def machine_slice_report(
    spark: SparkSession,
    tables_dir: str,
    month: str | None = "2024-03",
    store: str | None = "Arena Lintang 001",
    game_types: Iterable[str] | None = ("Racing", "Pusher"),
) -> DataFrame:
    sliced = M.filter_machine_slice(cleaned_log(spark, tables_dir), month, store, game_types)
    return M.rate_by_side(sliced).withColumn("band", game_rate_band("rate"))


def approx_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_rate_quantiles(M.rate_by_side(cleaned_log(spark, tables_dir)))


# --- Leak and watchlist ----------------------------------------------------------


def prepare_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_double(cleaned_leak(spark, tables_dir).select("row_id", "machine_name", "player_side", "ticket_leak"), "ticket_leak")


def join_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.join_leak(cleaned_log(spark, tables_dir), cleaned_leak(spark, tables_dir))


def leak_rate_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.leak_rate_by_machine(join_leak(spark, tables_dir))


def card_rate_band_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return join_leak(spark, tables_dir).select("row_id", "rate", card_rate_band("rate").alias("band"))


def card_rate_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.card_rate_bands(leak_rate_by_machine(spark, tables_dir))


def watchlist_with_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-machine watchlist with the game side's tickets, which the report labels show."""
    log = machine_sums(spark, tables_dir)
    by_machine = M.rate_by_machine(log)
    card = L.leak_rate_by_machine(L.join_leak(log, cleaned_leak(spark, tables_dir)))
    return L.watchlist_by_machine_full(by_machine, card)


def watchlist_by_machine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_with_tickets(spark, tables_dir).drop("ticket_out")


def watchlist_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = machine_sums(spark, tables_dir)
    joined = L.join_leak(log, cleaned_leak(spark, tables_dir))
    return L.watchlist_by_side(M.rate_by_side(log), joined)


def severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist_by_machine(spark, tables_dir).select(
        "machine_name", "max_rate", severity_expr("max_rate").alias("severity")
    )


def urgent_machines(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return L.urgent_machines(watchlist_by_machine(spark, tables_dir), n)


def urgent_machine_sides(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The machine sides with the worst rates."""
    return L.urgent_machines(watchlist_by_side(spark, tables_dir), n)


def rate_kpis_with_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rate_kpis_with_leak(cleaned_log(spark, tables_dir), cleaned_leak(spark, tables_dir))


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.report_labels(watchlist_with_tickets(spark, tables_dir))


# --- Uploaded workbooks ------------------------------------------------------------


def audit_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.audit_inputs(upload_rows(spark, tables_dir))


def drop_unnamed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.named_sales_headers(upload_rows(spark, tables_dir))


def ingest_sales_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = U.ingest_sales_workbooks(upload_rows(spark, tables_dir))
    return rows.select(
        "file_path", "row_no",
        sheet_timestamp("business_date", month_first_time=True, fractional_serial=True).alias("business_date"),
        "item", "category", "tender", F.col("gross_amount").alias("gross_amount_text"),
    )


def ingest_machine_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.ingest_machine_workbooks(upload_rows(spark, tables_dir)).select(
        "file_path", "row_no", "machine_name", "player_side", "ticket_out", "coin_in", "billing_period", "store", "game_type"
    )


def ingest_leak_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.ingest_leak_workbooks(upload_rows(spark, tables_dir)).select(
        "file_path", "row_no", "machine_name", "player_side", "ticket_leak"
    )


# --- Jobs ----------------------------------------------------------------------------
# Each job writes into a fresh run folder under the session's shared checkpoint folder.


def sales_report_job(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.sales_report_job(spark, pos_lines(spark, tables_dir), start, end, run_folder(spark, "sales_report"))


def reconciliation_job(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.reconciliation_job(spark, tables_dir, start, end, run_folder(spark, "reconciliation"))


def machine_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    log = T.read_table(spark, tables_dir, "machine_log")
    return jobs.machine_rate_job(spark, log, run_folder(spark, "machine_rate"))


def machine_watchlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    log = T.read_table(spark, tables_dir, "machine_log")
    leak = T.read_table(spark, tables_dir, "card_leak")
    return jobs.machine_watchlist_job(spark, log, leak, run_folder(spark, "machine_watchlist"))


def sales_workbook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.sales_workbook_job(spark, upload_rows(spark, tables_dir), run_folder(spark, "sales_workbooks"))


def machine_workbook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.machine_workbook_job(spark, upload_rows(spark, tables_dir), run_folder(spark, "machine_workbooks"))


def leak_workbook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.leak_workbook_job(spark, upload_rows(spark, tables_dir), run_folder(spark, "leak_workbooks"))


def upload_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.upload_landing_job(spark, upload_rows(spark, tables_dir), run_folder(spark, "upload_landing"))


# --- Exports -------------------------------------------------------------------------


def export_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans.storage import run_folder
    from venuelens.sinks.exports import export_sales as write_sales
    from venuelens.sinks.exports import place_by_month

    return write_sales(cleaned_sales(spark, tables_dir, place_by_month), run_folder(spark, "export_sales"), placed=True)


def export_rate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans.storage import run_folder
    from venuelens.sinks.exports import export_rate_summary as write_summary

    return write_summary(M.rate_by_side(cleaned_log(spark, tables_dir)), run_folder(spark, "export_rate_summary"))


def export_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.plans.storage import run_folder
    from venuelens.sinks.exports import export_json_records as write_records

    return write_records(cleaned_log(spark, tables_dir), run_folder(spark, "export_json_records"))


# --- Streams ---------------------------------------------------------------------------
# Each stream keeps its checkpoint and result table in a fresh run folder under the
# session's shared checkpoint folder, and returns the result once it has caught up.


def _stream_root(spark: SparkSession, name: str) -> str:
    from venuelens.plans.storage import run_folder

    return run_folder(spark, "streams", name)


def sales_channel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.streaming import reports

    pos = reports.read_table_stream(spark, tables_dir, "pos_sales")
    return reports.sales_channel_stream(spark, pos, _stream_root(spark, "sales_channel"))


def sales_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.streaming import reports

    pos = reports.read_table_stream(spark, tables_dir, "pos_sales")
    return reports.sales_daily_stream(spark, pos, _stream_root(spark, "sales_daily"))


def machine_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.streaming import reports

    log = reports.read_table_stream(spark, tables_dir, "machine_log")
    return reports.machine_rate_stream(spark, log, _stream_root(spark, "machine_rate"))


def reconciliation_stream(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    from venuelens.config import DEFAULT_BANK_FEEDS
    from venuelens.streaming import reports

    pos = reports.read_table_stream(spark, tables_dir, "pos_sales")
    banks = {f.name: reports.read_table_stream(spark, tables_dir, f.table) for f in DEFAULT_BANK_FEEDS}
    return reports.reconciliation_stream(spark, pos, banks, start, end, _stream_root(spark, "reconciliation"))


def upload_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from venuelens.streaming import reports

    rows = reports.read_table_stream(spark, tables_dir, "upload_rows")
    return reports.upload_landing_stream(spark, rows, _stream_root(spark, "upload_landing"))


def export_sales_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned sales line as spreadsheet files, one folder per month, under report column names."""
    from venuelens.config import SALES_EXPORT_NAMES
    from venuelens.plans.storage import join_path, run_folder
    from venuelens.sinks.workbooks import export_workbooks

    folder = run_folder(spark, "sales_workbooks_export")
    lines = cleaned_sales(spark, tables_dir).withColumn("month", F.date_format("business_date", "yyyy-MM"))
    named = lines.withColumnsRenamed({c: SALES_EXPORT_NAMES[c] for c in lines.columns if c in SALES_EXPORT_NAMES})
    manifest = export_workbooks(named, join_path(folder, "files"), "month", ["row_id"], sheet_name="Sales_Data_Processed")
    manifest.write.mode("errorifexists").parquet(join_path(folder, "manifest"))
    written = spark.read.parquet(join_path(folder, "manifest"))
    return written.select(
        F.when(F.col("group") != "__none__", F.col("group")).alias("month"),
        "part",
        F.col("rows").alias("lines"),
        "file",
    )


def export_rate_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate summary per machine side as workbooks; returns the rows read back from them."""
    from venuelens.plans.storage import join_path, run_folder
    from venuelens.sinks.exports import rate_summary_table
    from venuelens.sinks.workbooks import export_workbooks
    from venuelens.sources.workbooks import read_workbook_rows

    folder = run_folder(spark, "rate_workbook_export")
    summary = rate_summary_table(M.rate_by_side(cleaned_log(spark, tables_dir)))
    order = summary.columns[:2]
    manifest = export_workbooks(summary.withColumn("report", F.lit("rates")), join_path(folder, "files"), "report", order, sheet_name="Machine_Rate_Summary")
    manifest.write.parquet(join_path(folder, "manifest"))
    written = read_workbook_rows(spark, join_path(folder, "files")).where("row_no > 1")
    cell = lambda i: F.try_element_at("cells", F.lit(i))
    return written.select(
        cell(1).alias("machine_name"), cell(2).alias("player_side"), *[cell(i).cast("double").alias(name) for i, name in enumerate(("ticket_out", "coin_in", "rate"), 3)]
    )


def outlet_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.outlet_channel_mix(cleaned_sales(spark, tables_dir))


def machine_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.machine_month_over_month(cleaned_log(spark, tables_dir))


def settlement_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement lag of bank A, the feed that records both transaction time and settlement date."""
    bca = T.read_table(spark, tables_dir, "bca_transactions")
    return R.settlement_lag_profile(bca, "bca", "trx_datetime", "process_effective_date", "gross_amount")


# --- Audits and planning ---------------------------------------------------------------


def suggest_leak_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely machines for card-leak names that no logged machine bears."""
    from venuelens.operators.leak_names import suggest_leak_matches as suggest

    return suggest(cleaned_leak(spark, tables_dir), cleaned_log(spark, tables_dir))


def machine_alert_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when and for how long each machine has paid out too much."""
    return M.alert_spells(cleaned_log(spark, tables_dir))


def slice_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline machine figures for every month, store and game type and all their combinations."""
    return M.slice_kpi_cube(M.slice_base(cleaned_log(spark, tables_dir)).checkpoint())


def forecast_outlet_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of each outlet over the last four weeks, forecast from the days before them, next to the true ones."""
    from venuelens.operators.forecast import forecast_outlet_sales as forecast

    days = S.summed_sales(pos_lines(spark, tables_dir), {"outlet": F.col("outlet"), **S.by_period("day")})
    return forecast(days)


def excluded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the cleaned report leaves out, with the reason and the money they hold."""
    from venuelens.operators.exclusions import excluded_sales as excluded

    return excluded(pos_lines(spark, tables_dir))


def bill_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What guests buy along with a play ticket, per outlet and month."""
    from venuelens.operators.exclusions import bill_baskets as baskets

    return baskets(pos_lines(spark, tables_dir))


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines and settlements that were sent more than once, per feed and day."""
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.repeated_records_job(spark, tables_dir, run_folder(spark, "repeated_records"))


def trace_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale that each refund takes back, so that refunds without a sale come to light."""
    from venuelens.operators.refunds import trace_refunds as trace
    from venuelens.operators.repeats import with_mark, without_repeats
    from venuelens.plans.storage import run_folder

    path = run_folder(spark, "trace_refunds")
    lines = with_mark(pos_lines(spark, tables_dir), "row_id").where("gross_amount != 0")
    without_repeats(lines, "row_id").select("row_id", "outlet", "item", "gross_amount", "business_date").write.parquet(path)
    return trace(spark.read.parquet(path))


def store_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takings against settlements per store and month."""
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.store_reconciliation_job(spark, tables_dir, run_folder(spark, "store_reconciliation"))


def rate_band_tables(spark: SparkSession, tables_dir: str, by: str = "ticket_out", descending: bool = False) -> DataFrame:
    """Game and card rates per side and per machine, in bands ordered by a measure of the user's choice."""
    return L.rate_band_tables(machine_sums(spark, tables_dir), cleaned_leak(spark, tables_dir), by, descending)


def missing_feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a store's sales, settlements or machine log never came in."""
    from venuelens.config import DEFAULT_BANK_FEEDS
    from venuelens.operators import feeds

    pos = pos_lines(spark, tables_dir)
    tables = [("pos", pos, R.three_digits(F.right("outlet", F.lit(3))), "business_date"), ("machine", cleaned_log(spark, tables_dir), feeds.machine_store_code(), "day")]
    tables += [(feed.name, T.read_table(spark, tables_dir, feed.table), R.three_digits(F.substring(feed.terminal_col, 2, 3)), feed.date_col) for feed in DEFAULT_BANK_FEEDS]
    return feeds.missing_feed_days(feeds.feed_days(tables), pos.agg(F.to_date(F.max("business_date")).alias("day")).scalar())


def shortfall_causes_job(spark: SparkSession, tables_dir: str, start: str = "2024-01-01", end: str = "2024-06-30") -> DataFrame:
    """Each day's gap between takings and settlements, split into its causes."""
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.shortfall_causes_job(spark, tables_dir, start, end, run_folder(spark, "shortfall_causes"))


def month_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed months that late lines have changed, per outlet."""
    from venuelens.plans import jobs
    from venuelens.plans.storage import run_folder

    return jobs.month_close_job(spark, cleaned_sales(spark, tables_dir), run_folder(spark, "month_close"))


def outlet_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players were inside each outlet at the busiest moment of every day; re-sent lines count once."""
    from venuelens.operators.outlets import outlet_occupancy as occupancy, play_tickets
    from venuelens.operators.repeats import with_mark, without_repeats

    tickets = play_tickets(S.prepare_sales(with_mark(pos_lines(spark, tables_dir), "row_id")))
    return occupancy(without_repeats(tickets, "row_id"))
