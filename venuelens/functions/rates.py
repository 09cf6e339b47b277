"""Payout rates, percent changes and the labels derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.config import DEFAULT_THRESHOLDS, RateThresholds
from venuelens.functions.text import _col


def round_half_up(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals with halves going up: floor(x * 10^p + 0.5) / 10^p."""
    scale = float(10**places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def payout_rate(tickets: Column | str, coins: Column | str, leak: Column | str | None = None) -> Column:
    """(tickets + leak) / coins rounded to 4 places with halves up; 0 when coins <= 0.

    Always applied to sums, never averaged across groups.
    """
    t = _col(tickets).cast("double")
    if leak is not None:
        t = t + _col(leak).cast("double")
    c = _col(coins).cast("double")
    return F.when(c > 0, round_half_up(t / c, 4)).otherwise(F.lit(0.0))


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """(cur - prev) / prev * 100; when prev is 0: 100 if cur > 0 else NULL; NULL when prev is NULL."""
    cur_c, prev_c = _col(cur).cast("double"), _col(prev).cast("double")
    return (
        F.when(prev_c.isNull(), F.lit(None).cast("double"))
        .when(prev_c == 0, F.when(cur_c > 0, F.lit(100.0)))
        .otherwise((cur_c - prev_c) / prev_c * F.lit(100.0))
    )


def trend_label(change: Column | str, threshold: float = 5.0) -> Column:
    """Trending up above +threshold, down below -threshold, otherwise stable; NULL for NULL."""
    c = _col(change)
    return (
        F.when(c > threshold, F.lit("Trending up this period"))
        .when(c < -threshold, F.lit("Trending down this period"))
        .when(c.isNotNull(), F.lit("Relatively stable"))
    )


def severity(max_rate: Column | str, t: RateThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Inspection severity from the worst rate; every boundary is exclusive."""
    r = _col(max_rate)
    return (
        F.when(r > t.critical_above, F.lit("Critical"))
        .when(r > t.high_above, F.lit("High"))
        .when(r > t.medium_above, F.lit("Medium"))
        .otherwise(F.lit("Normal"))
    )


def game_rate_band(rate: Column | str, t: RateThresholds = DEFAULT_THRESHOLDS) -> Column:
    """High above 40, Medium from 30 to 40 inclusive, Low below 30."""
    r = _col(rate)
    return (
        F.when(r > t.game_high_above, F.lit("High"))
        .when((r >= t.medium_low) & (r <= t.medium_high), F.lit("Medium"))
        .when(r < t.medium_low, F.lit("Low"))
    )


def card_rate_band(rate: Column | str, t: RateThresholds = DEFAULT_THRESHOLDS) -> Column:
    """High above 55, Medium from 30 to 40 inclusive, Low below 30, Unbanded in (40, 55]."""
    r = _col(rate)
    return (
        F.when(r > t.card_high_above, F.lit("High"))
        .when((r >= t.medium_low) & (r <= t.medium_high), F.lit("Medium"))
        .when(r < t.medium_low, F.lit("Low"))
        .when(r.isNotNull(), F.lit("Unbanded"))
    )
