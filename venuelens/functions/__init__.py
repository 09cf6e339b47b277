"""Column expressions shared by the venue reports.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so each expression is evaluated inside whole-stage code generation
on the executors; no Python runs per row.
"""

from venuelens.functions.text import strip_ws, normalize_key, slug, is_blank
from venuelens.functions.parse import (
    plain_decimal,
    sheet_timestamp,
    normalize_side,
)
from venuelens.functions.rates import (
    payout_rate,
    pct_change,
    trend_label,
    severity,
    game_rate_band,
    card_rate_band,
)
from venuelens.functions.calendar import calendar_keys
from venuelens.functions.labels import compact_money, compact_count, indonesian_number, rate_text

__all__ = [
    "strip_ws",
    "normalize_key",
    "slug",
    "is_blank",
    "plain_decimal",
    "sheet_timestamp",
    "normalize_side",
    "payout_rate",
    "pct_change",
    "trend_label",
    "severity",
    "game_rate_band",
    "card_rate_band",
    "calendar_keys",
    "compact_money",
    "compact_count",
    "indonesian_number",
    "rate_text",
]
