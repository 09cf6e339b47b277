"""Sales report: classify POS lines and aggregate revenue.

The cleaned line table (``prepare_sales``) is a category filter, the item
labels (merchandise tag, ticket type and channel from ordered pattern rules),
the free-merchandise drop and measure coercion. The labels depend on the item
text alone, so batch input classifies each distinct item once and joins the
small dictionary back to the lines by broadcast; the lines themselves are
never shuffled for it. Every report then aggregates the cleaned lines with
partial (map-side) aggregation, so even a channel or item holding a large
share of all lines only moves one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_SALES_RULES, SalesRules
from venuelens.functions.calendar import calendar_keys
from venuelens.functions.parse import MEASURE_TYPE, plain_decimal
from venuelens.functions.rates import pct_change, round_half_up, trend_label
from venuelens.functions.text import normalize_key, slug, strip_ws
from venuelens.operators.common import as_double, is_string_column, require_columns
from venuelens.sources.tables import as_date, day_start

SALES_REQUIRED = ("category", "item", "gross_amount")
SALES_MEASURES = ("gross_amount", "item_qty", "net_sales", "discount", "tax")


# Column holding the trimmed, lower-cased item while the rules run.
ITEM_KEY = "_item_key"


def _item_key(df: DataFrame) -> Column:
    """The matching key: the precomputed key column when present, else computed from the item."""
    return F.col(ITEM_KEY) if ITEM_KEY in df.columns else normalize_key("item")


def filter_ticket_categories(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Keep lines whose category is exactly one of the ticketing categories."""
    return df.where(F.col("category").isin(list(rules.ticket_categories)))


def tag_merchandise(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Add ``is_merchandise``: the trimmed, lower-cased item ends in a sock size."""
    return df.withColumn(
        "is_merchandise",
        F.coalesce(_item_key(df).rlike(rules.merchandise_pattern), F.lit(False)),
    )


def raw_gross_is_free(df: DataFrame, col: str = "gross_amount") -> Column:
    """The raw gross is missing or zero; unparseable text is not free."""
    if is_string_column(df, col):
        text = strip_ws(col)
        return text.isNull() | (text == "") | F.coalesce(plain_decimal(text, default=None) == 0, F.lit(False))
    return F.col(col).isNull() | (F.col(col) == 0)


def drop_free_merchandise(df: DataFrame, gross_col: str = "gross_amount") -> DataFrame:
    """Drop merchandise lines whose raw gross is missing or 0; every other line stays."""
    return df.where(~(F.col("is_merchandise") & raw_gross_is_free(df, gross_col)))


def classify_ticket_type(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Add ``ticket_type`` from the first matching pattern; merchandise gets NULL."""
    key = _item_key(df)
    expr = None
    for pattern, label in rules.ticket_types:
        cond = ~F.col("is_merchandise") & key.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn("ticket_type", expr)


def attribute_channel(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Add ``channel``: merchandise gets its own channel, typed tickets the first matching rule."""
    key = _item_key(df)
    expr = F.when(F.col("is_merchandise"), F.lit(rules.merchandise_channel)).when(
        F.col("ticket_type").isNull(), F.lit(None).cast("string")
    )
    for pattern, label in rules.channels:
        expr = expr.when(key.rlike(pattern), F.lit(label))
    return df.withColumn("channel", expr.otherwise(F.lit(rules.default_channel)))


def drop_unclassified(df: DataFrame) -> DataFrame:
    """Drop lines that got neither a ticket type nor a channel."""
    return df.where(F.col("ticket_type").isNotNull() | F.col("channel").isNotNull())


def coerce_sales_measures(df: DataFrame) -> DataFrame:
    """Measures as exact decimals with NULL (or an absent column) as 0; text parses as a plain decimal."""
    cols = {}
    for name in SALES_MEASURES:
        if name not in df.columns:
            cols[name] = F.lit(0).cast(MEASURE_TYPE)
        elif is_string_column(df, name):
            cols[name] = plain_decimal(name)
        else:
            cols[name] = F.coalesce(F.col(name).cast(MEASURE_TYPE), F.lit(0).cast(MEASURE_TYPE))
    return df.withColumns(cols)


def classify_items(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Add ``is_merchandise``, ``ticket_type`` and ``channel`` from the item text of each row.

    The key is computed once per row and shared by every pattern.
    """
    return (
        df.withColumn(ITEM_KEY, normalize_key("item"))
        .transform(tag_merchandise, rules)
        .transform(classify_ticket_type, rules)
        .transform(attribute_channel, rules)
        .drop(ITEM_KEY)
    )


def item_dictionary(lines: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Classification of every distinct item text among the lines, classified items only.

    The pattern rules depend on the item text alone, and a venue sells far
    fewer distinct items than it rings up lines, so the regular expressions
    run once per item instead of once per line. The grouping is a hash
    aggregate with map-side combining, so an item that holds a large share of
    the lines costs one partial row per task. ``lines`` (the item's line
    count) is kept for inspection.
    """
    items = lines.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
    labelled = classify_items(items, rules)
    classified = F.col("is_merchandise") | F.col("ticket_type").isNotNull()
    # Written as one expression over the aggregate's output so the optimizer keeps
    # it above the grouping; pushed below, it would run the patterns on every line.
    keep = F.col("lines") * F.when(classified, F.lit(1)).otherwise(F.lit(0)) > 0
    return labelled.where(keep)


# Largest item dictionary, in estimated bytes, that is broadcast to every task.
BROADCAST_DICTIONARY_BYTES = 64 * 1024 * 1024
# Estimated bytes per dictionary row besides the item text: labels, flag and row overhead.
_DICTIONARY_ROW_BYTES = 96


def attach_item_labels(
    lines: DataFrame,
    labels: DataFrame,
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_DICTIONARY_BYTES,
) -> DataFrame:
    """Join lines to an item dictionary on the item text, broadcasting it only after measuring it.

    When the session has a checkpoint folder the dictionary is checkpointed
    (it is small and now computed once) and its size measured: within
    ``max_broadcast_bytes`` it is broadcast and the lines are never shuffled;
    beyond it the lines are shuffled by item and joined by hash, where
    adaptive execution splits a hot item across tasks. Without a checkpoint
    folder the choice is left to adaptive execution.
    """
    if lines.sparkSession.sparkContext.getCheckpointDir():
        labels = labels.checkpoint(eager=True)
        size = labels.agg(
            F.coalesce(F.sum(F.octet_length("item") + F.lit(_DICTIONARY_ROW_BYTES)), F.lit(0)).alias("bytes")
        ).first()["bytes"]
        labels = F.broadcast(labels) if size <= max_broadcast_bytes else labels.hint("shuffle_hash")
    joined = lines.join(labels, "item", how)
    return joined.select(*lines.columns, *[c for c in labels.columns if c not in lines.columns])


def label_lines(ticketing: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Every ticketing line with ``is_merchandise``, ``ticket_type`` and ``channel`` from the full item dictionary.

    Lines with no item keep NULL labels and ``is_merchandise`` false.
    """
    items = ticketing.where(F.col("item").isNotNull()).groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
    labels = classify_items(items, rules).drop("lines")
    joined = attach_item_labels(ticketing, labels, how="left")
    return joined.withColumn("is_merchandise", F.coalesce(F.col("is_merchandise"), F.lit(False)))


def prepare_sales(df: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES, place: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The cleaned, classified line table every sales report reads.

    Keeps every input column (item and tender untrimmed) and adds
    ``ticket_type`` and ``channel``; measures become exact decimals with NULL
    as 0. Re-sent copies stay separate lines. The result depends only on each
    line, never on row order or partitioning.

    Batch input is classified through :func:`item_dictionary`, attached to
    the lines by :func:`attach_item_labels`; streaming input is classified
    line by line. ``place`` may move and sort the lines, for example for a
    writer; it gets them before their measures become wide decimals.
    """
    require_columns(df, SALES_REQUIRED, "sales lines")
    if "business_date" not in df.columns:
        df = df.withColumn("business_date", F.lit(None).cast("timestamp_ntz"))
    if "tender" not in df.columns:
        df = df.withColumn("tender", F.lit(None).cast("string"))
    ticketing = filter_ticket_categories(df, rules)
    if df.isStreaming:
        classified = drop_unclassified(drop_free_merchandise(classify_items(ticketing, rules)))
    else:
        # The dictionary holds classified items only, so the inner join drops
        # unclassified lines without a filter on the labels.
        labels = item_dictionary(ticketing, rules).drop("lines")
        classified = drop_free_merchandise(attach_item_labels(ticketing, labels))
    classified = classified.drop("is_merchandise")
    return coerce_sales_measures(place(classified) if place else classified)


# Whether a summed row stands for lines whose raw gross is missing or 0.
RAW_FREE = "_raw_free"


def item_totals(lines: DataFrame, by: dict[str, Column] | None = None, measures=SALES_MEASURES, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Ticketing lines summed per item, free flag and the columns of ``by``; classify them with :func:`classified_totals`."""
    if "tender" not in lines.columns:
        lines = lines.withColumn("tender", F.lit(None).cast("string"))
    ticketing = filter_ticket_categories(lines, rules).where(F.col("item").isNotNull())
    flagged = coerce_sales_measures(ticketing.withColumn(RAW_FREE, raw_gross_is_free(ticketing)))
    return flagged.groupBy(*[c.alias(name) for name, c in (by or {}).items()], "item", RAW_FREE).agg(
        F.count(F.lit(1)).alias(LINE_WEIGHT), *[F.sum(m).alias(m) for m in measures]
    )


def classified_totals(totals: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Item totals with ``ticket_type`` and ``channel``; unclassified items and free merchandise are dropped.

    The patterns run on one row of each item, and its other rows take the
    labels over. An item has at most two rows for each combination of the
    report's columns, however many lines it has.
    """
    own = Window.partitionBy("item")
    once = F.row_number().over(own.orderBy(LINE_WEIGHT)) == 1
    labelled = (
        totals.withColumn("_once", once)
        .withColumn(ITEM_KEY, F.when(F.col("_once"), normalize_key("item")))
        .transform(tag_merchandise, rules)
        .transform(classify_ticket_type, rules)
        .transform(attribute_channel, rules)
        .withColumns({c: F.max(c).over(own) for c in ("is_merchandise", "ticket_type", "channel")})
    )
    return drop_unclassified(labelled).where(~(F.col("is_merchandise") & F.col(RAW_FREE))).drop("_once", ITEM_KEY, "is_merchandise", RAW_FREE)


def summed_sales(df: DataFrame, by: dict[str, Column] | None = None, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """What a report needs of the cleaned lines, summed before classifying: one scan, no join, no job while planning.

    ``by`` names the columns that the report groups by besides ticket type and
    channel, for example ``{"business_date": ...}``. Every aggregate report
    accepts the result in place of cleaned lines.
    """
    require_columns(df, SALES_REQUIRED, "sales lines")
    return classified_totals(item_totals(df, by, rules=rules), rules)


def by_period(unit: str) -> dict[str, Column]:
    """Grouping for :func:`summed_sales`: the business date cut to its ``day`` or ``month``."""
    return {"business_date": F.date_trunc(unit, "business_date").cast("timestamp_ntz")}


# --- Slices -----------------------------------------------------------------


def month_bounds(month: str):
    """First day of ``YYYY-MM`` and first day of the following month."""
    first = as_date(f"{month}-01")
    nxt = as_date(f"{first.year + (first.month == 12)}-{first.month % 12 + 1:02d}-01")
    return first, nxt


def _ts_lit(d) -> Column:
    return day_start(d)


def filter_month(sales: DataFrame, month: str | None) -> DataFrame:
    """Lines of one calendar month as a half-open range; no month keeps every line, undated too."""
    if not month:
        return sales
    first, nxt = month_bounds(month)
    ts = F.col("business_date")
    return sales.where((ts >= _ts_lit(first)) & (ts < _ts_lit(nxt)))


def filter_month_to_date(sales: DataFrame, as_of) -> DataFrame:
    """Lines from the first of ``as_of``'s month through the end of ``as_of``."""
    import datetime as _dt

    d = as_date(as_of)
    ts = F.col("business_date")
    return sales.where((ts >= _ts_lit(d.replace(day=1))) & (ts < _ts_lit(d + _dt.timedelta(days=1))))


def filter_trailing_days(daily: DataFrame, as_of, days: int = 90, day_col: str = "day") -> DataFrame:
    """Series days on or after ``as_of - days``; later days, even past ``as_of``, stay."""
    import datetime as _dt

    if days not in (7, 30, 90):
        raise ValueError("days must be 7, 30 or 90")
    return daily.where(F.col(day_col) >= F.lit(as_date(as_of) - _dt.timedelta(days=days)))


# --- Aggregates ---------------------------------------------------------------

# Weight column of a pre-aggregated sales base: how many lines a row stands for.
LINE_WEIGHT = "line_weight"


def line_count(df: DataFrame) -> Column:
    """Number of lines: a row count on lines, the sum of weights on a sales base."""
    if LINE_WEIGHT in df.columns:
        return F.sum(LINE_WEIGHT).cast("bigint")
    return F.count(F.lit(1))


def sales_base(sales: DataFrame) -> DataFrame:
    """Cleaned lines summed per (business day, ticket type, channel, trimmed tender).

    Every sales report except previews and pages can be computed from this
    table instead of the lines: ``business_date`` becomes the start of the
    day, measures are exact sums and ``line_weight`` counts the lines. It is
    orders of magnitude smaller than the lines, so a job scans the lines once
    and derives all of its reports from the base.
    """
    return sales.groupBy(
        F.to_date("business_date").cast("timestamp_ntz").alias("business_date"),
        "ticket_type",
        "channel",
        strip_ws("tender").alias("tender"),
    ).agg(
        *[F.sum(m).alias(m) for m in SALES_MEASURES],
        line_count(sales).alias(LINE_WEIGHT),
    )



def sales_kpis(sales: DataFrame) -> DataFrame:
    """One row: total gross, line count, gross per line (2 places), whole quantity, net, discount, tax."""
    zero = F.lit(0).cast(MEASURE_TYPE)
    agg = sales.agg(
        F.coalesce(F.sum("gross_amount"), zero).alias("total_gross"),
        F.coalesce(line_count(sales), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("item_qty"), zero).alias("total_quantity"),
        F.coalesce(F.sum("net_sales"), zero).alias("net_sales"),
        F.coalesce(F.sum("discount"), zero).alias("discount"),
        F.coalesce(F.sum("tax"), zero).alias("tax"),
    )
    return agg.select(
        F.col("total_gross").cast("double").alias("total_gross"),
        F.col("transactions"),
        F.when(
            F.col("transactions") > 0,
            round_half_up(F.col("total_gross").cast("double") / F.col("transactions"), 2),
        )
        .otherwise(F.lit(0.0))
        .alias("avg_per_transaction"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("net_sales").cast("double").alias("net_sales"),
        F.col("discount").cast("double").alias("discount"),
        F.col("tax").cast("double").alias("tax"),
    )


def sales_daily_exact(sales: DataFrame) -> DataFrame:
    """Exact decimal gross and quantity per business day; undated lines excluded."""
    return (
        sales.where(F.col("business_date").isNotNull())
        .groupBy(F.to_date("business_date").alias("day"))
        .agg(F.sum("gross_amount").alias("gross_amount"), F.sum("item_qty").alias("item_qty"))
    )


def sales_daily(sales: DataFrame) -> DataFrame:
    """Gross and quantity per business day that has lines."""
    return as_double(sales_daily_exact(sales), "gross_amount", "item_qty")


def sales_monthly(sales: DataFrame) -> DataFrame:
    """Gross and quantity per calendar month (first day and ``YYYY-MM`` label)."""
    monthly = (
        sales.where(F.col("business_date").isNotNull())
        .groupBy(F.trunc(F.to_date("business_date"), "month").alias("month"))
        .agg(F.sum("gross_amount").alias("gross_amount"), F.sum("item_qty").alias("item_qty"))
    )
    return as_double(
        monthly.select("month", F.date_format("month", "yyyy-MM").alias("month_label"), "gross_amount", "item_qty"),
        "gross_amount",
        "item_qty",
    )


def sales_by_ticket_type(sales: DataFrame) -> DataFrame:
    """Gross and line count per ticket type; merchandise (no ticket type) excluded."""
    return as_double(
        sales.where(F.col("ticket_type").isNotNull())
        .groupBy("ticket_type")
        .agg(F.sum("gross_amount").alias("gross_amount"), line_count(sales).alias("lines")),
        "gross_amount",
    )


def sales_by_channel(sales: DataFrame) -> DataFrame:
    """Line count and gross per channel, merchandise included."""
    return as_double(
        sales.groupBy("channel").agg(line_count(sales).alias("lines"), F.sum("gross_amount").alias("gross_amount")),
        "gross_amount",
    )


def sales_by_tender(sales: DataFrame) -> DataFrame:
    """Gross per trimmed, case-kept payment method with a slug; blank methods excluded."""
    keyed = sales.select(strip_ws("tender").alias("tender"), "gross_amount").where(
        F.col("tender").isNotNull() & (F.col("tender") != "")
    )
    agg = keyed.groupBy("tender").agg(F.sum("gross_amount").alias("gross_amount"))
    return as_double(agg.select("tender", slug("tender").alias("slug"), "gross_amount"), "gross_amount")


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Net sales and line count per English weekday of the true calendar date."""
    return as_double(
        sales.where(F.col("business_date").isNotNull())
        .groupBy(F.date_format("business_date", "EEEE").alias("weekday"))
        .agg(F.sum("net_sales").alias("net_sales"), line_count(sales).alias("lines")),
        "net_sales",
    )


def busiest_days(by_weekday: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` weekdays by net sales, rank 1 for the largest; ties by weekday name."""
    order = [F.col("net_sales").desc(), F.col("weekday").asc()]
    top = by_weekday.orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "weekday",
        "net_sales",
        "lines",
    )


def _monthly_measures(sales: DataFrame) -> DataFrame:
    """Exact monthly sums of gross, net, discount and tax plus line counts; undated lines under NULL."""
    return sales.groupBy(F.trunc(F.to_date("business_date"), "month").alias("month")).agg(
        F.sum("gross_amount").alias("gross"),
        F.sum("net_sales").alias("net"),
        F.sum("discount").alias("discount"),
        F.sum("tax").alias("tax"),
        line_count(sales).alias("lines"),
    )


_MEASURES = ("gross", "net", "discount", "tax")


def _month_label(cur: Column, prev: Column) -> Column:
    return F.concat(F.date_format(cur, "yyyy-MM"), F.lit(" vs "), F.date_format(prev, "yyyy-MM"))


def compare_previous_month(sales: DataFrame) -> DataFrame:
    """Each month's sums against the calendar previous month, with percent change and trend.

    The window runs over the monthly table, which has one row per month
    whatever the line volume.
    """
    monthly = _monthly_measures(sales.where(F.col("business_date").isNotNull())).drop("lines")
    months = Window.orderBy("month")
    adjacent = F.lag("month").over(months) == F.add_months("month", -1)
    joined = monthly.withColumns({f"prev_{m}": F.when(adjacent, F.lag(m).over(months)) for m in _MEASURES})
    change = pct_change("gross", "prev_gross")
    return joined.select(
        "month",
        _month_label(F.col("month"), F.add_months("month", -1)).alias("label"),
        *[F.col(m).cast("double").alias(m) for m in _MEASURES],
        *[F.col(f"prev_{m}").cast("double").alias(f"prev_{m}") for m in _MEASURES],
        change.alias("gross_change_pct"),
        trend_label(change).alias("trend"),
    )


def compare_latest_months(sales: DataFrame) -> DataFrame:
    """The latest observed month against the previous observed month, adjacent or not.

    With fewer than two dated months the sums cover every line (undated too)
    and the comparison fields are NULL; with no lines there is no row. All
    work after the single pass over the lines happens on the monthly table.
    """
    monthly = _monthly_measures(sales)
    # The window orders the monthly table only: one row per observed month.
    ranked = monthly.withColumn(
        "rk",
        F.when(F.col("month").isNotNull(), F.dense_rank().over(Window.orderBy(F.col("month").desc_nulls_last()))),
    )
    pick = {}
    for m in _MEASURES:
        pick[f"cur_{m}"] = F.sum(F.when(F.col("rk") == 1, F.col(m)))
        pick[f"prev_{m}"] = F.sum(F.when(F.col("rk") == 2, F.col(m)))
        pick[f"all_{m}"] = F.sum(m)
    one = ranked.agg(
        F.count("month").alias("n_months"),
        F.sum("lines").alias("n_lines"),
        F.max(F.when(F.col("rk") == 1, F.col("month"))).alias("cur_month"),
        F.max(F.when(F.col("rk") == 2, F.col("month"))).alias("prev_month"),
        *[v.alias(k) for k, v in pick.items()],
    )
    two = F.col("n_months") >= 2
    cols = [
        F.col("cur_month"),
        F.when(two, F.col("prev_month")).alias("prev_month"),
        F.when(two, _month_label(F.col("cur_month"), F.col("prev_month"))).alias("label"),
    ]
    for m in _MEASURES:
        cols.append(F.when(two, F.col(f"cur_{m}")).otherwise(F.col(f"all_{m}")).cast("double").alias(m))
    for m in _MEASURES:
        cols.append(F.when(two, F.col(f"prev_{m}")).cast("double").alias(f"prev_{m}"))
    out = one.where(F.col("n_lines") > 0).select(*cols)
    # pct_change is NULL whenever prev_gross is, i.e. with fewer than two months.
    change = pct_change("gross", "prev_gross")
    return out.withColumn("gross_change_pct", change).withColumn("trend", trend_label("gross_change_pct"))


def preview_sales(sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` lines with the smallest row_id, leading report columns first, numbered 1..n."""
    lead = ["business_date", "category", "item", "ticket_type", "channel", "gross_amount", "item_qty"]
    rest = [c for c in sales.columns if c not in lead and c != "row_id"]
    top = sales.orderBy("row_id").limit(n)
    # The window numbers at most n rows left by the limit.
    return as_double(
        top.select(
            F.row_number().over(Window.orderBy("row_id")).cast("int").alias("position"),
            "row_id",
            *lead,
            *rest,
        ),
        "gross_amount",
        "item_qty",
    )


def calendar_table(sales: DataFrame) -> DataFrame:
    """Calendar keys of every line: day, month, previous month, weekday and a short label."""
    keys = calendar_keys("business_date")
    return sales.select("row_id", *[v.alias(k) for k, v in keys.items()])


def outlet_channel_mix(sales: DataFrame) -> DataFrame:
    """Per outlet and month, each channel's lines and gross with its share of the outlet's month.

    The shares are computed on the monthly table (one row per outlet, month
    and channel), so the window never sees individual lines.
    """
    monthly = (
        sales.where(F.col("business_date").isNotNull())
        .groupBy("outlet", F.trunc(F.to_date("business_date"), "month").alias("month"), "channel")
        .agg(line_count(sales).alias("lines"), F.sum("gross_amount").alias("gross_amount"))
    )
    whole = Window.partitionBy("outlet", "month")
    total_gross = F.sum("gross_amount").over(whole)
    total_lines = F.sum("lines").over(whole)
    return monthly.select(
        "outlet",
        "month",
        "channel",
        "lines",
        F.col("gross_amount").cast("double").alias("gross_amount"),
        F.when(total_gross != 0, (F.col("gross_amount") / total_gross).cast("double")).alias("gross_share"),
        (F.col("lines") / total_lines).cast("double").alias("line_share"),
    )
