"""Which sale each refund takes back.

Going through the lines of an outlet, item and amount in order of time, every
refund takes the latest sale before it that no earlier refund took. That is how
brackets pair up: with a height that each sale raises by one and each refund
lowers by one, a refund belongs to the sale that last crossed the same height,
and a refund that is the first to cross it has no sale. The heights are running
totals that many tasks share, so one busy item doesn't end up in one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.text import normalize_key
from venuelens.operators.ranking import running_totals

GROUP = ["outlet", "_item", "_size"]


def trace_refunds(sales: DataFrame) -> DataFrame:
    """One row per refund with sale_row_id and sale_date of the sale it takes back, both null if there is none.

    Refunds without an outlet, item or date fit no sale. Lines of amount 0 or
    null are neither sales nor refunds. ``sales`` is read several times, so it
    should be a written table.
    """
    amount = F.col("gross_amount")
    lines = sales.where(amount != 0).withColumns({"_item": normalize_key("item"), "_size": F.abs(amount), "_step": F.when(amount > 0, 1).otherwise(-1)})
    dated = F.col("outlet").isNotNull() & F.col("item").isNotNull() & F.col("business_date").isNotNull()
    refunds = lines.where("_step < 0")
    # Lines are sorted by the number of their group, and only refunds keep their texts.
    groups = refunds.where(dated).select(GROUP).distinct().withColumn("_group", F.monotonically_increasing_id()).checkpoint()
    texts = ["outlet", "item", "gross_amount"]
    fitting = lines.where(dated).join(groups, GROUP).select("_group", "business_date", "row_id", "_step", *[F.when(F.col("_step") < 0, F.col(c)).alias(c) for c in texts])

    high = running_totals(fitting, ["_group"], [F.col("business_date"), F.col("row_id")], "_step", "_height")
    # A sale leads up to its height, a refund comes down from one above its own.
    crossed = high.withColumn("_level", F.greatest("_height", F.col("_height") - F.col("_step")))
    before = Window.partitionBy("_group", "_level").orderBy("business_date", "row_id")
    traced = crossed.withColumns({"sale_row_id": F.lag("row_id").over(before), "sale_date": F.lag("business_date").over(before)}).where("_step < 0")
    return traced.select("row_id", *texts, "sale_row_id", "sale_date").unionByName(refunds.where(~dated).select("row_id", *texts), allowMissingColumns=True)
