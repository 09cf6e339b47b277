"""Display text for charts and report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.text import _col

_EXACT = "decimal(38,6)"


def _fixed(x: Column, places: int) -> Column:
    """Decimal half-up rounding written without grouping or exponent."""
    return F.round(x.cast(_EXACT), places).cast(f"decimal(38,{places})").cast("string")


def _in_units(x: Column, power: int, places: int) -> Column:
    """A decimal in units of 10**power, rounded once."""
    return _fixed(F.round(x, places - power) / F.lit(10**power), places)


def compact_money(c: Column | str, currency: str = "Rp") -> Column:
    """Short money label: Rp1.2B, Rp1.2M, Rp12K or Rp12; negatives are never abbreviated."""
    g = _col(c).cast(_EXACT)
    body = (
        F.when(g >= 1e9, F.concat(_in_units(g, 9, 1), F.lit("B")))
        .when(g >= 1e6, F.concat(_in_units(g, 6, 1), F.lit("M")))
        .when(g >= 1e3, F.concat(_in_units(g, 3, 0), F.lit("K")))
        .otherwise(_fixed(g, 0))
    )
    return F.concat(F.lit(currency), body)


def compact_count(c: Column | str) -> Column:
    """Short count label: 1.2M, 1.2K or 12; there is no B step."""
    q = _col(c).cast(_EXACT)
    return (
        F.when(q >= 1e6, F.concat(_in_units(q, 6, 1), F.lit("M")))
        .when(q >= 1e3, F.concat(_in_units(q, 3, 1), F.lit("K")))
        .otherwise(_fixed(q, 0))
    )


def indonesian_number(c: Column | str) -> Column:
    """Dots between thousands and a comma before up to three fraction digits: 1.234.567,5."""
    english = F.call_function("format_number", _col(c).cast(_EXACT), F.lit("#,##0.###"))
    return F.translate(english, ",.", ".,")


def rate_text(c: Column | str, dash_when_not_positive: bool = False) -> Column:
    """A rate with four decimals; optionally an em dash when the rate is not above zero."""
    r = _col(c)
    text = F.format_string("%.4f", r.cast("double"))
    if dash_when_not_positive:
        return F.when(r > 0, text).otherwise(F.lit("—"))
    return text
