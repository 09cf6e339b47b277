"""Parsing of spreadsheet cells held as text: numbers, dates and player sides."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.text import strip_ws, _col

# Measures keep four decimal places; 20 integer digits leave room for any sum.
MEASURE_TYPE = "decimal(24,4)"

# A plain decimal numeral: optional sign, digits, optional point and fraction.
# No grouping separators and no locale, so "1,234" is not a number and "1.000" is one.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Strict ISO day with an optional time (machine logs), and the wider ISO date-time of sales exports.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
_MONTH_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_MONTH_FIRST_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
_WHOLE_SERIAL = r"^[0-9]{1,7}$"
_FRACTIONAL_SERIAL = r"^[0-9]{1,7}(\.[0-9]+)?$"

# Spreadsheet day serials count days from this date (the 1900 date system).
SERIAL_EPOCH = _dt.datetime(1899, 12, 30)
# The largest serial a spreadsheet accepts (9999-12-31).
MAX_SERIAL = 2958465


def plain_decimal(c: Column | str, default: float | None = 0) -> Column:
    """Parse text as a plain decimal numeral with four places; anything else gives ``default``.

    Numeric input columns are passed through the same cast, so the function can be
    applied to a column whether it arrived as text or as a number.
    """
    text = strip_ws(_col(c).cast("string"))
    parsed = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MEASURE_TYPE))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(MEASURE_TYPE))


def sheet_timestamp(
    c: Column | str,
    month_first_time: bool = False,
    fractional_serial: bool = False,
) -> Column:
    """Parse a date cell written as text into ``timestamp_ntz``.

    Tried in order on the trimmed text: ISO ``YYYY-MM-DD`` with an optional
    ``HH:MM:SS`` (any ISO date-time when ``month_first_time``, the form sales
    exports use); month-first ``MM/DD/YYYY`` (with an optional time when
    ``month_first_time``); a spreadsheet day serial counted from 1899-12-30
    (whole days, or with a fraction of a day when ``fractional_serial``).
    Anything else, including impossible calendar dates, gives NULL.

    Each form is recognised by one anchored pattern and converted by a
    ``try_cast``, which rejects impossible dates without raising.
    """
    text = strip_ws(_col(c).cast("string"))
    mf_pattern = _MONTH_FIRST_TIME if month_first_time else _MONTH_FIRST_DATE
    # Month-first text is rewritten as year-month-day, which the cast understands.
    month_first = F.regexp_replace(text, mf_pattern, "$3-$1-$2" + ("$4" if month_first_time else ""))
    serial_pattern = _FRACTIONAL_SERIAL if fractional_serial else _WHOLE_SERIAL
    serial_days = text.try_cast("decimal(24,16)")
    micros = F.round(serial_days * F.lit(86_400_000_000), 0).cast("long")
    serial = F.when(
        serial_days <= F.lit(MAX_SERIAL),
        F.timestamp_add("MICROSECOND", micros, F.lit(SERIAL_EPOCH.isoformat(" ")).cast("timestamp_ntz")),
    )
    return (
        F.when(text.rlike(_ISO if month_first_time else _ISO_DAY), text.try_cast("timestamp_ntz"))
        .when(text.rlike(mf_pattern), month_first.try_cast("timestamp_ntz"))
        .when(text.rlike(serial_pattern), serial)
    )


def normalize_side(c: Column | str) -> Column:
    """Trim a player side, write whole numbers without ``.0`` and turn blanks into NULL."""
    text = strip_ws(_col(c).cast("string"))
    whole = F.regexp_replace(text, r"^([+-]?[0-9]+)\.0+$", "$1")
    return F.when(text != "", whole)
