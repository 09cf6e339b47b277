"""Daily reconciliation of POS takings against bank settlements.

The POS lines and both bank feeds are filtered to the range inside their
scans, unioned with one zero row per calendar day, and summed by day in a
single aggregate. The union replaces the calendar's three left joins: every
day of the range appears exactly once, each source contributes one partial
row per day per task, and a reversed range is empty by construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_BANK_FEEDS, POS_FEED, BankFeed
from venuelens.functions.parse import MEASURE_TYPE
from venuelens.operators.common import as_double
from venuelens.sources.tables import DateLike, as_date, scan_sales_range

POS_AMOUNT = "gross_sales_all_incl"


def calendar(spark: SparkSession, start: DateLike, end: DateLike) -> DataFrame:
    """One row per day from start to end inclusive; empty when the range is reversed.

    Generated by ``spark.range`` on the executors, sized by the range alone.
    """
    lo, hi = as_date(start), as_date(end)
    n = max((hi - lo).days + 1, 0)
    return spark.range(0, n).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("day"))


def pos_daily_exact(pos: DataFrame, start: DateLike, end: DateLike, amount: str = POS_AMOUNT) -> DataFrame:
    """Exact daily sum of the POS amount over every raw line in range; all-NULL days give NULL."""
    return (
        scan_sales_range(pos, start, end)
        .groupBy(F.to_date("business_date").alias("day"))
        .agg(F.sum(amount).alias("pos"))
    )


def pos_daily_totals(pos: DataFrame, start: DateLike, end: DateLike, amount: str = POS_AMOUNT) -> DataFrame:
    """Daily POS takings over all raw lines, any category, copies included."""
    return as_double(pos_daily_exact(pos, start, end, amount), "pos")


def bank_daily_totals(settlements: DataFrame) -> DataFrame:
    """Daily settled amount per bank from :func:`scan_settlements` rows."""
    agg = settlements.groupBy("bank", F.col("settle_date").alias("day")).agg(F.sum("amount").alias("amount"))
    return as_double(agg, "amount")


def fill_calendar(
    spark: SparkSession,
    daily: DataFrame,
    start: DateLike,
    end: DateLike,
    value_cols: tuple[str, ...] = ("gross_amount", "item_qty"),
    day_col: str = "day",
) -> DataFrame:
    """Exactly one row per day of the range; values from the series, 0 where it has none.

    Series days outside the range are dropped. The series is unioned with a
    zero-valued calendar and summed by day, so no join is needed.
    """
    lo, hi = as_date(start), as_date(end)
    series = daily.where((F.col(day_col) >= F.lit(lo)) & (F.col(day_col) <= F.lit(hi))).select(
        F.col(day_col).alias("day"), *[F.col(c).cast("double").alias(c) for c in value_cols]
    )
    zeros = calendar(spark, lo, hi).select("day", *[F.lit(0.0).alias(c) for c in value_cols])
    return (
        series.unionByName(zeros)
        .groupBy("day")
        .agg(*[F.sum(c).alias(c) for c in value_cols])
    )


def reconcile_daily(
    spark: SparkSession,
    pos: DataFrame,
    settlements: DataFrame,
    start: DateLike,
    end: DateLike,
    amount: str = POS_AMOUNT,
    banks: Sequence[str] = tuple(f.name for f in DEFAULT_BANK_FEEDS),
) -> DataFrame:
    """Per calendar day: POS takings, each bank's settlements, their total and the difference.

    ``difference = bank_total - pos``; ``shortfall`` is ``difference < 0``.
    Same-day matching only. ``settlements`` are rows of
    :func:`venuelens.sources.tables.scan_settlements` for the same range.
    """
    lo, hi = as_date(start), as_date(end)
    nul = F.lit(None).cast(MEASURE_TYPE)
    pos_rows = scan_sales_range(pos, lo, hi).select(
        F.to_date("business_date").alias("day"), F.col(amount).cast(MEASURE_TYPE).alias("pos"),
        *[nul.alias(b) for b in banks],
    )
    amt = F.col("amount").cast(MEASURE_TYPE)
    bank_rows = settlements.where((F.col("settle_date") >= F.lit(lo)) & (F.col("settle_date") <= F.lit(hi))).select(
        F.col("settle_date").alias("day"),
        nul.alias("pos"),
        *[F.when(F.col("bank") == b, amt).alias(b) for b in banks],
    )
    days = calendar(spark, lo, hi).select("day", nul.alias("pos"), *[nul.alias(b) for b in banks])
    zero = F.lit(0).cast(MEASURE_TYPE)
    summed = (
        pos_rows.unionByName(bank_rows)
        .unionByName(days)
        .groupBy("day")
        .agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("pos", *banks)])
    )
    bank_total = sum((F.col(b) for b in banks[1:]), F.col(banks[0]))
    out = summed.withColumn("bank_total", bank_total).withColumn(
        "difference", F.col("bank_total") - F.col("pos")
    )
    return as_double(
        out.select("day", "pos", *banks, "bank_total", "difference", (F.col("difference") < 0).alias("shortfall")),
        "pos", *banks, "bank_total", "difference",
    )


def _amounts(recon: DataFrame) -> list[str]:
    """Takings, one column per bank, their total and the difference."""
    return [c for c in recon.columns if c not in ("day", "shortfall")]


def reconciliation_totals(recon: DataFrame) -> DataFrame:
    """One row: grand totals of all amounts and the number of shortfall days; zeros when empty."""
    return recon.agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in _amounts(recon)],
        F.count(F.when(F.col("shortfall"), F.lit(1))).alias("shortfall_days"),
    )


def reconciliation_month_summary(recon: DataFrame) -> DataFrame:
    """Monthly sums of all amounts and the count of shortfall days."""
    return recon.groupBy(F.trunc("day", "month").alias("month")).agg(
        *[F.sum(c).alias(c) for c in _amounts(recon)],
        F.count(F.when(F.col("shortfall"), F.lit(1))).alias("shortfall_days"),
    )


def settlement_lag_profile(transactions: DataFrame, bank: str, time_col: str, settle_col: str, amount_col: str) -> DataFrame:
    """How many days after the transaction a bank settles it: transactions and amount per lag in days.

    Only transactions with both a transaction time and a settlement date
    count. The result has one row per lag value, so it stays tiny whatever
    the feed's size, and shows which lag window a reconciliation should allow.
    """
    lag = F.datediff(F.col(settle_col), F.to_date(F.col(time_col)))
    dated = transactions.where(F.col(time_col).isNotNull() & F.col(settle_col).isNotNull())
    agg = dated.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(amount_col).alias("amount")
    )
    return as_double(agg.select(F.lit(bank).alias("bank"), "lag_days", "transactions", "amount"), "amount")


def three_digits(code: Column) -> Column:
    """The code of a known store, or null."""
    return F.when(code.rlike("^[0-9]{3}$"), code)


def reconcile_stores(
    pos: DataFrame, settlements: dict[str, DataFrame], feeds: Sequence[BankFeed] = DEFAULT_BANK_FEEDS, pos_feed: BankFeed = POS_FEED
) -> DataFrame:
    """Per store and month: POS takings, what each bank settled for the store's terminals, and the difference.

    The last three characters of an outlet are its store's code, and so are the
    second to fourth of a terminal; anything but three digits is an unknown
    store, which has rows of its own. ``settlements`` has each feed's table
    under its name. Every dated row counts, whatever its category.
    """
    sources = [(pos_feed, pos, F.right("outlet", F.lit(3)))]
    sources += [(feed, settlements[feed.name], F.substring(feed.terminal_col, 2, 3)) for feed in feeds]
    zero = F.lit(0).cast(MEASURE_TYPE)
    names = [feed.name for feed, _, _ in sources]
    summed = None
    for feed, table, code in sources:
        own = (
            table.where(F.col(feed.date_col).isNotNull())
            .groupBy(three_digits(code).alias("store_code"), F.trunc(F.to_date(feed.date_col), "month").alias("month"))
            .agg(F.sum(F.col(feed.amount_col).cast(MEASURE_TYPE)).alias("amount"))
            .select("store_code", "month", *[(F.col("amount") if name == feed.name else F.lit(None).cast(MEASURE_TYPE)).alias(name) for name in names])
        )
        summed = own if summed is None else summed.unionByName(own)
    stores = summed.groupBy("store_code", "month").agg(*[F.coalesce(F.sum(name), zero).alias(name) for name in names])
    total = reduce(Column.__add__, [F.col(feed.name) for feed in feeds])
    out = stores.withColumn("bank_total", total).withColumn("difference", F.col("bank_total") - F.col(pos_feed.name))
    return as_double(out.withColumn("shortfall", F.col("difference") < 0), *names, "bank_total", "difference")
