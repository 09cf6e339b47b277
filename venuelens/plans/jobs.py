"""Batch jobs: read the facts, clean once, write the cleaned table, then every report.

Each job writes its cleaned table first and computes the reports from that
written table. The write cuts the lineage (a lost executor recomputes from
the table, not from the raw facts), lets every report prune to the range's
partitions, and means the raw facts are scanned and classified only once.
A job owns the folders it writes under its output root: each output is
written with ``overwrite``, so rerunning a job for the same input replaces
its own outputs instead of appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuelens.config import DEFAULT_BANK_FEEDS, DEFAULT_SALES_RULES, POS_FEED, BankFeed, SalesRules
from venuelens.functions.parse import MEASURE_TYPE
from venuelens.functions.rates import severity
from venuelens.operators import leak as L
from venuelens.operators import machines as M
from venuelens.operators import reconciliation as R
from venuelens.operators import sales as S
from venuelens.operators.common import as_double
from venuelens.operators.feeds import shortfall_causes
from venuelens.operators.outlets import month_closings, with_closing
from venuelens.operators.repeats import repeated_rows, repeats_by_day
from venuelens.plans.storage import join_path
from venuelens.sinks.exports import by_folder, rate_summary_table
from venuelens.sources import tables as TB
from venuelens.sources import uploads as U

SALES_LINE_COLUMNS = [
    "row_id", "business_date", "outlet", "item", "category", "tender", "ticket_type", "channel",
    "gross_amount", "item_qty", "net_sales", "discount", "tax",
]
_SALES_MEASURES = ["gross_amount", "item_qty", "net_sales", "discount", "tax"]


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        by_folder(df, *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def sales_report_job(
    spark: SparkSession,
    pos: DataFrame,
    start,
    end,
    output_root: str,
    rules: SalesRules = DEFAULT_SALES_RULES,
) -> DataFrame:
    """Daily sales job for the inclusive business days start..end.

    Cleans and classifies the range's POS lines and writes them as a table of
    their own, ``<root>/lines/range=<start>_<end>``, partitioned by month and
    day. A rerun for the same range replaces it. Ranges may overlap:
    :func:`current_sales_lines` reads every day once. The KPI row and the daily, monthly, ticket
    type, channel, tender, weekday and latest-month tables go to
    ``<root>/reports/<start>_<end>/``. Missing required columns fail before
    any row is read. Returns the cleaned lines of the range read back.
    """
    lo, hi = TB.as_date(start), TB.as_date(end)
    cleaned = S.prepare_sales(TB.scan_sales_range(pos, lo, hi), rules)
    lines = cleaned.select(*SALES_LINE_COLUMNS).withColumns(
        {
            "month": F.date_format("business_date", "yyyy-MM"),
            "day": F.date_format("business_date", "yyyy-MM-dd"),
        }
    )
    covers = f"{lo.isoformat()}_{hi.isoformat()}"
    lines_path = join_path(output_root, "lines", f"range={covers}")
    _write(lines, lines_path, ["month", "day"])
    covered = spark.range(1).select(F.lit(covers).alias("range"), F.lit(lo).alias("start"), F.lit(hi).alias("end"), F.current_timestamp().alias("finished"))
    covered.coalesce(1).write.mode("append").parquet(join_path(output_root, "runs"))
    sales = _read(spark, lines_path, lines.schema).drop("month", "day")
    reports = join_path(output_root, "reports", covers)
    publish_sales_reports(spark, sales, reports)
    return as_double(sales.select(*SALES_LINE_COLUMNS), *_SALES_MEASURES)


def current_sales_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """The cleaned lines of all runs of :func:`sales_report_job`, each day from the last run that covered it."""
    runs = spark.read.parquet(join_path(output_root, "runs")).where(F.col("start") <= F.col("end"))
    days = runs.select("range", "finished", F.explode(F.sequence("start", "end")).alias("day"))
    newest = days.groupBy("day").agg(F.max_by("range", "finished").alias("range"))
    lines = spark.read.parquet(join_path(output_root, "lines"))
    return lines.join(newest, ["range", "day"], "left_semi").select(*SALES_LINE_COLUMNS)


def publish_sales_reports(spark: SparkSession, sales: DataFrame, folder: str) -> None:
    """Write every sales report table under ``folder``.

    The lines are scanned once into the per-day base (written as ``base``);
    every report is then computed from that small table.
    """
    base_path = join_path(folder, "base")
    _write(S.sales_base(sales), base_path)
    base = spark.read.parquet(base_path)
    for name, table in sales_report_tables(base).items():
        _write(table, join_path(folder, name))


def sales_report_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """Every sales report table, computed from cleaned lines or from their per-day base."""
    weekday = S.sales_by_weekday(sales)
    return {
        "kpis": S.sales_kpis(sales),
        "daily": S.sales_daily(sales),
        "monthly": S.sales_monthly(sales),
        "ticket_type": S.sales_by_ticket_type(sales),
        "channel": S.sales_by_channel(sales),
        "tender": S.sales_by_tender(sales),
        "weekday": weekday,
        "busiest_days": S.busiest_days(weekday),
        "latest_months": S.compare_latest_months(sales),
    }


def reconciliation_job(
    spark: SparkSession,
    tables_dir: str,
    start,
    end,
    output_root: str,
    feeds: tuple[BankFeed, ...] = DEFAULT_BANK_FEEDS,
) -> DataFrame:
    """Daily POS-to-bank reconciliation for start..end: the daily table and one totals row.

    A reversed range writes an empty daily table and a zero totals row.
    """
    pos = TB.read_table(spark, tables_dir, "pos_sales")
    settlements = TB.scan_settlements(spark, tables_dir, start, end, feeds)
    daily = R.reconcile_daily(spark, pos, settlements, start, end, banks=[f.name for f in feeds])
    base = join_path(output_root, f"{TB.as_date(start).isoformat()}_{TB.as_date(end).isoformat()}")
    daily_path = join_path(base, "daily")
    _write(daily, daily_path)
    written = _read(spark, daily_path, daily.schema)
    _write(R.reconciliation_totals(written), join_path(base, "totals"))
    return written


def store_reconciliation_job(
    spark: SparkSession, tables_dir: str, output_root: str, feeds: tuple[BankFeed, ...] = DEFAULT_BANK_FEEDS
) -> DataFrame:
    """Write takings against settlements, one row per store and month, to ``<root>/stores``; returns the written table."""
    settlements = {feed.name: TB.read_table(spark, tables_dir, feed.table) for feed in feeds}
    path = join_path(output_root, "stores")
    _write(R.reconcile_stores(TB.read_table(spark, tables_dir, "pos_sales"), settlements, feeds), path)
    return spark.read.parquet(path)


def repeated_records_job(
    spark: SparkSession, tables_dir: str, output_root: str, feeds: tuple[BankFeed, ...] = (POS_FEED, *DEFAULT_BANK_FEEDS)
) -> DataFrame:
    """List every repeated record of the given feeds in ``<root>/repeats`` and sum them by feed and day.

    The list names the feed, the record's id and the id of the original, with the day and amount it adds.
    """
    path = join_path(output_root, "repeats")
    for feed in feeds:
        repeats = repeated_rows(TB.read_table(spark, tables_dir, feed.table), feed.id_col)
        listed = repeats.select(
            F.col(feed.id_col).alias("id"), "original_id", F.to_date(feed.date_col).alias("day"), F.col(feed.amount_col).cast(MEASURE_TYPE).alias("amount")
        )
        _write(listed, join_path(path, f"feed={feed.name}"))
    return repeats_by_day(spark.read.parquet(path))


def month_close_job(spark: SparkSession, sales: DataFrame, output_root: str) -> DataFrame:
    """List the lines that came in after their month was closed in ``<root>/late_lines``; returns what they change per outlet and month."""
    lines = with_closing(sales)
    _write(lines.where("late").select("row_id", "outlet", "month", "gross_amount"), join_path(output_root, "late_lines"))
    path = join_path(output_root, "months")
    _write(month_closings(lines), path)
    return spark.read.parquet(path)


def shortfall_causes_job(spark: SparkSession, tables_dir: str, start, end, output_root: str) -> DataFrame:
    """Write why settlements differ from takings on every day of start..end to ``<root>/causes``; returns the written table.

    Only bank A records when a transaction was made, so the other bank's delays stay unexplained.
    """
    bank = next(feed for feed in DEFAULT_BANK_FEEDS if feed.name == "bca")
    pos, timed = (TB.read_table(spark, tables_dir, feed.table) for feed in (POS_FEED, bank))
    daily = R.reconcile_daily(spark, pos, TB.scan_settlements(spark, tables_dir, start, end), start, end)
    repeats = repeated_records_job(spark, tables_dir, output_root)
    in_range = timed.where(TB.day_range(bank.date_col, start, end) | TB.day_range("trx_datetime", start, end))
    causes = shortfall_causes(daily, repeats, TB.scan_sales_range(pos, start, end), in_range, POS_FEED, bank, "trx_datetime")
    path = join_path(output_root, "causes")
    _write(causes, path)
    return spark.read.parquet(path)


def machine_rate_job(spark: SparkSession, log_raw: DataFrame, output_root: str) -> DataFrame:
    """Monthly arcade job over the whole machine log.

    Writes the cleaned log partitioned by month, then rate by machine, rate by
    day, the KPI row, the top 15 machines, the filter lists and the per-side
    rate summary export. Returns the per-side rates read back from the export.
    """
    cleaned = M.prepare_machine_log(log_raw).withColumn("month_key", F.date_format("month", "yyyy-MM"))
    log_path = join_path(output_root, "log")
    _write(cleaned, log_path, ["month_key"])
    log = _read(spark, log_path, cleaned.schema).drop("month_key")
    # One scan of the cleaned log into a base per day and store; every output derives from it.
    base_path = join_path(output_root, "base")
    _write(M.machine_base(log, ["day", "store", *M.SIDE_KEYS]), base_path)
    base = spark.read.parquet(base_path)
    by_machine = M.rate_by_machine(base)
    outputs = {
        "rate_by_machine": by_machine,
        "rate_daily": M.rate_daily(base),
        "kpis": M.rate_kpis(base),
        "top_machines": M.top_machines(by_machine, 15),
        "available_months": base.where(F.col("day").isNotNull())
        .select(F.trunc("day", "month").alias("month"))
        .distinct()
        .select("month", F.date_format("month", "yyyy-MM").alias("month_label")),
        "available_values": M.available_values(base),
    }
    for name, table in outputs.items():
        _write(table, join_path(output_root, name))
    by_side = M.rate_by_side(base)
    _write(rate_summary_table(by_side), join_path(output_root, "rate_summary"))
    side_path = join_path(output_root, "rate_by_side")
    _write(by_side, side_path)
    return spark.read.parquet(side_path)


def machine_watchlist_job(spark: SparkSession, log_raw: DataFrame, leak_raw: DataFrame, output_root: str) -> DataFrame:
    """Machine logs plus card leak: watchlists, urgent machines, rate bands and the KPI row with leak.

    Returns the per-machine watchlist with severity, read back from its file.
    """
    log = M.prepare_machine_log(log_raw)
    leak = L.prepare_leak(leak_raw)
    # One scan of the log into the per-side base; every output derives from it.
    base_path = join_path(output_root, "side_base")
    _write(M.machine_base(log), base_path)
    base = spark.read.parquet(base_path)
    joined_path = join_path(output_root, "join_leak")
    _write(L.join_leak(base, leak), joined_path)
    joined = spark.read.parquet(joined_path)
    by_machine = M.rate_by_machine(base)
    card = L.leak_rate_by_machine(joined)
    machine_list = L.watchlist_by_machine(by_machine, card).withColumn("severity", severity("max_rate"))
    machine_path = join_path(output_root, "watchlist_by_machine")
    _write(machine_list, machine_path)
    written = spark.read.parquet(machine_path)
    outputs = {
        "watchlist_by_side": L.watchlist_by_side(M.rate_by_side(base), joined),
        "urgent_machines": L.urgent_machines(written.drop("severity"), 15),
        "game_rate_bands": M.ranked_rate_bands(by_machine),
        "card_rate_bands": L.card_rate_bands(card),
        "kpis_with_leak": L.rate_kpis_with_leak(base, leak),
    }
    for name, table in outputs.items():
        _write(table, join_path(output_root, name))
    return written


# --- Uploaded workbooks ------------------------------------------------------------


def _quarantine(rows: DataFrame, manifest: DataFrame, path: str) -> None:
    """Rows of rejected files, with the reasons, kept for inspection."""
    rejected = manifest.where(~F.col("accepted")).select(
        "file_path", "extension_ok", "missing_columns", "too_narrow"
    )
    _write(rows.join(rejected, "file_path"), path)


def sales_workbook_job(spark: SparkSession, rows: DataFrame, output_root: str) -> DataFrame:
    """Ingest uploaded sales exports: audit, quarantine rejects, clean and classify, publish reports.

    Returns the cleaned lines of accepted files keyed by file and row.
    """
    sales_rows = rows.where(U.kind_of() == "sales")
    manifest = U.landing_manifest(sales_rows, any_case=True)
    _write(manifest, join_path(output_root, "manifest"))
    manifest = spark.read.parquet(join_path(output_root, "manifest"))
    _quarantine(sales_rows, manifest, join_path(output_root, "quarantine"))
    accepted = manifest.where(F.col("accepted")).select("file_path")
    raw = U.ingest_sales_workbooks(sales_rows).join(accepted, "file_path", "left_semi")
    lines = workbook_sales_lines(raw)
    lines_path = join_path(output_root, "lines")
    _write(lines, lines_path)
    written = spark.read.parquet(lines_path)
    publish_sales_reports(spark, written, join_path(output_root, "reports"))
    return as_double(
        written.select(
            "file_path", "row_no", "business_date", "item", "category", "ticket_type", "channel", "gross_amount", "item_qty"
        ),
        "gross_amount",
        "item_qty",
    )


def workbook_sales_lines(raw: DataFrame) -> DataFrame:
    """Typed, classified lines from sales workbook cells (text)."""
    from venuelens.functions.parse import sheet_timestamp

    typed = raw.withColumn(
        "business_date", sheet_timestamp("business_date", month_first_time=True, fractional_serial=True)
    )
    return S.prepare_sales(typed)


def machine_workbook_job(spark: SparkSession, rows: DataFrame, output_root: str) -> DataFrame:
    """Ingest uploaded machine logs: audit, quarantine rejects, land cleaned rows keyed by file and row."""
    machine_rows = rows.where(U.kind_of() == "machine")
    manifest = U.landing_manifest(machine_rows, any_case=True)
    _write(manifest, join_path(output_root, "manifest"))
    manifest = spark.read.parquet(join_path(output_root, "manifest"))
    _quarantine(machine_rows, manifest, join_path(output_root, "quarantine"))
    accepted = manifest.where(F.col("accepted")).select("file_path")
    raw = U.ingest_machine_workbooks(machine_rows).join(accepted, "file_path", "left_semi")
    cleaned = M.prepare_machine_log(raw.withColumn("row_id", F.lit(None).cast("long")))
    out = as_double(
        cleaned.select(
            "file_path", "row_no", "store", "machine_name", "player_side", "game_type", "day", "ticket_out", "coin_in"
        ),
        "ticket_out",
        "coin_in",
    )
    path = join_path(output_root, "log")
    _write(out, path)
    return spark.read.parquet(path)


def leak_workbook_job(spark: SparkSession, rows: DataFrame, output_root: str) -> DataFrame:
    """Ingest headerless leak sheets: audit, quarantine narrow files, land cleaned leak rows."""
    leak_rows = rows.where(U.kind_of() == "leak")
    manifest = U.landing_manifest(leak_rows, any_case=True)
    _write(manifest, join_path(output_root, "manifest"))
    manifest = spark.read.parquet(join_path(output_root, "manifest"))
    _quarantine(leak_rows, manifest, join_path(output_root, "quarantine"))
    raw = U.ingest_leak_workbooks(leak_rows)
    cleaned = L.prepare_leak(raw)
    out = as_double(cleaned.select("file_path", "row_no", "machine_name", "player_side", "ticket_leak"), "ticket_leak")
    path = join_path(output_root, "leak")
    _write(out, path)
    return spark.read.parquet(path)


def upload_landing_job(spark: SparkSession, rows: DataFrame, output_root: str) -> DataFrame:
    """Land every uploaded workbook into per-kind tables with an audit manifest.

    Accepted rows go to ``<root>/landed/<kind>`` as decoded cells, rejected
    files to ``<root>/quarantine``. Outputs are replaced on every run, so a
    rerun after a stop lands each file exactly once. Returns the manifest.
    """
    manifest = U.landing_manifest(rows)
    manifest_path = join_path(output_root, "manifest")
    _write(manifest, manifest_path)
    manifest = spark.read.parquet(manifest_path)
    _quarantine(rows, manifest, join_path(output_root, "quarantine"))
    accepted = manifest.where(F.col("accepted")).select("file_path")
    landed = land_rows(rows.join(accepted, "file_path", "left_semi"))
    _write(landed, join_path(output_root, "landed"), ["kind"])
    return manifest


def land_rows(rows: DataFrame) -> DataFrame:
    """Data rows of accepted files (header rows removed), tagged with their kind."""
    header_no = F.when(U.kind_of() == "sales", F.lit(7)).when(U.kind_of() == "machine", F.lit(1))
    return rows.where(header_no.isNull() | (F.col("row_no") > header_no)).withColumn("kind", U.kind_of())
