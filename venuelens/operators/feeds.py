"""What the feeds lack: days that never came in, and why takings and settlements differ.

Both reports reduce every feed to sums or flags per day first, so only rows the
size of the calendar meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.config import BankFeed
from venuelens.functions.parse import MEASURE_TYPE
from venuelens.functions.text import normalize_key, strip_ws
from venuelens.operators.common import as_double
from venuelens.operators.reconciliation import three_digits
from venuelens.operators.repeats import without_repeats


def machine_store_code(store: Column | str = "store") -> Column:
    """The store code at the end of a machine log's store name, or null."""
    return three_digits(F.right(strip_ws(store), F.lit(3)))


def missing_feed_days(present: DataFrame, last_due: Column) -> DataFrame:
    """Unbroken runs of days for which a store's feed has no rows.

    ``present`` has (store_code, feed, day), repeats allowed. A feed is due
    from its own first day to ``last_due``; rows without a code or day don't
    count. The days between two present ones are missing, so no calendar has
    to be built.
    """
    days = present.where(F.col("store_code").isNotNull() & F.col("day").isNotNull()).distinct()
    own = Window.partitionBy("store_code", "feed").orderBy("day")
    after_last = F.date_add(last_due, 1)
    until = F.coalesce(F.lead("day").over(own), after_last)
    runs = days.select("store_code", "feed", F.date_add("day", 1).alias("first_day"), F.date_sub(F.least(until, after_last), 1).alias("last_day"))
    found = runs.where("first_day <= last_day")
    return found.select(
        "store_code",
        "feed",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("long").alias("days"),
        (F.col("last_day") == last_due).alias("ongoing"),
    )


def shortfall_causes(
    daily: DataFrame, repeats: DataFrame, pos: DataFrame, timed: DataFrame, pos_feed: BankFeed, timed_feed: BankFeed, made_at: str, cash: Sequence[str] = ("cash",)
) -> DataFrame:
    """Split each day's difference between settlements and takings into repeats, cash, timing and an unexplained rest.

    ``daily`` is the daily reconciliation and ``repeats`` the amounts of
    repeated records (feed, day, amount). ``pos`` and ``timed`` are the sales
    lines and the settlements whose own time is known; each record counts once,
    and other days than those of ``daily`` may be left out of both. Cash never
    reaches the banks; ``timing`` is what was settled on the day less what was
    made on it. The four parts add up to the difference.
    """

    def per_day(table: DataFrame, day: str, amount: Column, name: str) -> DataFrame:
        return table.where(F.col(day).isNotNull()).groupBy(F.to_date(day).alias("day")).agg(F.sum(amount.cast(MEASURE_TYPE)).alias(name))

    sign = F.when(F.col("feed") == pos_feed.name, -F.col("amount")).otherwise(F.col("amount"))
    # Copies have the same tender, so only cash lines need to be searched for them.
    in_cash = without_repeats(pos.where(normalize_key("tender").isin(list(cash))), pos_feed.id_col)
    # Each settlement as two rows, one for the day it was settled and one for the day it was made.
    dated = without_repeats(timed, timed_feed.id_col).select(
        F.col(timed_feed.amount_col).alias("amount"), F.to_date(timed_feed.date_col).alias("settled"), F.to_date(made_at).alias("made")
    )
    moved = dated.unpivot("amount", ["settled", "made"], "event", "day")
    parts = [
        per_day(repeats, "day", sign, "repeats"),
        per_day(in_cash, pos_feed.date_col, -F.col(pos_feed.amount_col), "cash"),
        per_day(moved, "day", F.when(F.col("event") == "settled", F.col("amount")).otherwise(-F.col("amount")), "timing"),
    ]
    names = ["repeats", "cash", "timing"]
    null = F.lit(None).cast(MEASURE_TYPE)
    rows = [part.select("day", *[(F.col(n) if n in part.columns else null).alias(n) for n in names]) for part in parts]
    zero = F.lit(0).cast(MEASURE_TYPE)
    summed = reduce(DataFrame.unionByName, rows).groupBy("day").agg(*[F.coalesce(F.sum(n), zero).alias(n) for n in names])
    joined = daily.select("day", F.col("difference").cast(MEASURE_TYPE).alias("difference")).join(summed, "day", "left")
    filled = joined.withColumns({n: F.coalesce(n, zero) for n in names})
    rest = reduce(Column.__sub__, [F.col(n) for n in names], F.col("difference"))
    return as_double(filled.withColumn("unexplained", rest), "difference", *names, "unexplained")


def feed_days(tables: Sequence[tuple[str, DataFrame, Column, str]]) -> DataFrame:
    """(store_code, feed, day) with rows, from (feed, table, store code, date column) of every feed."""
    found = [table.select(code.alias("store_code"), F.lit(feed).alias("feed"), F.to_date(day).alias("day")).distinct() for feed, table, code, day in tables]
    return reduce(DataFrame.unionByName, found)
