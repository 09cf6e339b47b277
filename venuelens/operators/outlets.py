"""Reports per outlet: months that late lines have changed, and how full an outlet is at its busiest moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_SALES_RULES, SalesRules
from venuelens.functions.parse import MEASURE_TYPE


def with_closing(sales: DataFrame) -> DataFrame:
    """Dated lines with ``month``, ``closed`` (the outlet has lines of a later month) and ``late``.

    Lines came in by ascending ``row_id``. The outlet's first line of any later
    month closes a month, and lines of the month after that one are late. Only
    one row per outlet and month is needed to find the closing lines.
    """
    lines = sales.where(F.col("business_date").isNotNull()).withColumn("month", F.trunc(F.to_date("business_date"), "month"))
    later = Window.partitionBy("_outlet").orderBy("_month").rowsBetween(1, Window.unboundedFollowing)
    firsts = lines.groupBy(F.col("outlet").alias("_outlet"), F.col("month").alias("_month")).agg(F.min("row_id").alias("_first"))
    closings = firsts.select("_outlet", "_month", F.min("_first").over(later).alias("_closing"))
    joined = lines.join(closings, F.col("outlet").eqNullSafe(F.col("_outlet")) & (F.col("month") == F.col("_month")))
    return joined.withColumns(
        {"closed": F.col("_closing").isNotNull(), "late": F.coalesce(F.col("row_id") > F.col("_closing"), F.lit(False))}
    ).drop("_outlet", "_month", "_closing")


def month_closings(lines: DataFrame) -> DataFrame:
    """Per outlet and month: whether it is closed, its gross amount without late lines, and what these add."""
    zero = F.lit(0).cast(MEASURE_TYPE)
    total = lambda late: F.coalesce(F.sum(F.when(F.col("late") == late, F.col("gross_amount"))), zero).cast("double")
    return lines.groupBy("outlet", "month").agg(
        F.bool_or("closed").alias("closed"), total(False).alias("closed_gross"), F.count_if("late").alias("late_lines"), total(True).alias("late_gross")
    )


def play_tickets(sales: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """The cleaned lines that let players in: dated play tickets of a positive quantity."""
    return sales.where(F.col("business_date").isNotNull() & (F.col("item_qty") > 0) & F.col("ticket_type").startswith(rules.play_ticket))


def outlet_occupancy(sales: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Players per outlet and day, and the most that were inside at any one moment, with the first such moment.

    ``sales`` are cleaned lines without repeats. A play ticket lets its players
    in at the line's time for the hours that it names, until midnight at the
    latest. Arrivals and departures are summed per moment before they are
    followed through the day.
    """
    tickets = play_tickets(sales, rules)
    hours = F.regexp_extract("ticket_type", r"(\d+) Jam", 1).cast("int")
    stays = tickets.select(
        "outlet",
        F.to_date("business_date").alias("day"),
        F.explode(
            F.array(
                F.struct(F.col("business_date").alias("moment"), F.col("item_qty").alias("change"), F.col("item_qty").alias("came")),
                F.struct(F.timestamp_add("HOUR", hours, "business_date").alias("moment"), (-F.col("item_qty")).alias("change"), (F.col("item_qty") * 0).alias("came")),
            )
        ).alias("event"),
    ).select("outlet", "day", "event.*")
    moments = stays.where(F.to_date("moment") == F.col("day")).groupBy("outlet", "day", "moment").agg(F.sum("change").alias("change"), F.sum("came").alias("came"))
    so_far = Window.partitionBy("outlet", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    followed = moments.withColumn("inside", F.sum("change").over(so_far))
    return followed.groupBy("outlet", "day").agg(
        F.sum("came").cast("double").alias("players"),
        F.max("inside").cast("double").alias("peak_players"),
        F.min_by("moment", F.struct(-F.col("inside"), "moment")).alias("peak_start"),
    )
