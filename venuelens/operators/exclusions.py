"""What the cleaned sales report leaves out, and what guests buy besides their tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_SALES_RULES, SalesRules
from venuelens.functions.text import normalize_key
from venuelens.operators.sales import RAW_FREE, attach_item_labels, classify_items, coerce_sales_measures, filter_ticket_categories, item_dictionary, raw_gross_is_free


def _category_reason(rules: SalesRules) -> Column:
    """Why a line's category keeps it out of the report; null if it doesn't."""
    spellings = [c.strip().lower() for c in rules.ticket_categories]
    kept = F.coalesce(F.col("category").isin(list(rules.ticket_categories)), F.lit(False))
    meant = F.coalesce(normalize_key("category").isin(spellings), F.lit(False))
    return F.when(~kept, F.when(meant, F.lit("category_spelling")).otherwise(F.lit("other_category")))


def excluded_sales(lines: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Lines that the cleaned report drops: number and gross amount per reason, category and item.

    The reasons are those of the report's own steps, in their order:
    ``category_spelling`` (a ticketing category but for case or white space),
    ``other_category``, ``free_merchandise`` and ``unclassified``. Together with
    the cleaned lines they account for every line. Lines are summed per item
    before the patterns run.
    """
    flagged = coerce_sales_measures(lines.withColumn(RAW_FREE, raw_gross_is_free(lines)))
    totals = flagged.groupBy("category", "item", RAW_FREE).agg(F.count(F.lit(1)).alias("lines"), F.sum("gross_amount").alias("gross_amount"))
    labelled = classify_items(totals, rules)
    reason = (
        F.when(_category_reason(rules).isNotNull(), _category_reason(rules))
        .when(F.col("is_merchandise") & F.col(RAW_FREE), F.lit("free_merchandise"))
        .when(F.col("ticket_type").isNull() & F.col("channel").isNull(), F.lit("unclassified"))
    )
    dropped = labelled.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return dropped.groupBy("reason", "category", normalize_key("item").alias("item")).agg(
        F.sum("lines").alias("lines"), F.sum("gross_amount").cast("double").alias("gross_amount")
    )


def bill_baskets(lines: DataFrame, rules: SalesRules = DEFAULT_SALES_RULES) -> DataFrame:
    """Per outlet and month, the bills with a play ticket and how many of them hold companions, merchandise or other goods.

    A bill is all lines of one outlet and bill number; lines without either
    belong to none. Its month is that of its earliest line. Every line is looked
    at once: the items' labels are attached by broadcast, then one grouping
    makes a row of facts per bill.
    """
    labels = item_dictionary(filter_ticket_categories(lines, rules), rules).drop("lines")
    numbered = lines.where(F.col("outlet").isNotNull() & F.col("bill_no").isNotNull())
    needed = numbered.withColumn(RAW_FREE, raw_gross_is_free(numbered)).select("outlet", "bill_no", "business_date", "category", "item", "gross_amount", RAW_FREE)
    joined = attach_item_labels(needed, labels, how="left").withColumn("reason", _category_reason(rules))
    in_report = F.col("reason").isNull() & F.col("channel").isNotNull() & ~(F.col("is_merchandise") & F.col(RAW_FREE))
    facts = {
        "play": in_report & F.col("ticket_type").startswith(rules.play_ticket),
        "companion": in_report & F.col("ticket_type").startswith(rules.companion_ticket),
        "merchandise": in_report & F.col("ticket_type").isNull(),
        "other": (F.col("reason") == "other_category") & F.col("category").isNotNull(),
    }
    bills = joined.groupBy("outlet", "bill_no").agg(
        F.min("business_date").alias("begun"), F.sum("gross_amount").alias("gross"), *[F.bool_or(F.coalesce(fact, F.lit(False))).alias(name) for name, fact in facts.items()]
    )
    return bills.where("play").groupBy("outlet", F.trunc(F.to_date("begun"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("play_bills"),
        *[F.count_if(F.col(name)).alias(f"with_{name}") for name in ("companion", "merchandise", "other")],
        (F.coalesce(F.sum("gross"), F.lit(0)).cast("double") / F.count(F.lit(1))).alias("gross_per_bill"),
    )
