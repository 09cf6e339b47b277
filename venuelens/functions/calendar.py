"""Calendar keys derived from a timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.text import _col


def calendar_keys(ts: Column | str) -> dict[str, Column]:
    """Day, first of month, first of previous month, English weekday and a ``Jan 5`` label."""
    day = F.to_date(_col(ts))
    month = F.trunc(day, "month")
    return {
        "day": day,
        "month": month,
        "prev_month": F.add_months(month, -1),
        "weekday": F.date_format(day, "EEEE"),
        "day_label": F.date_format(day, "MMM d"),
    }
