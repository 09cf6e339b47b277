"""Text normalisation: Unicode-aware trimming, key folding and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters Python's str.isspace() accepts: tab, line feed,
# vertical tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical space
# and ideographic space. Spark's trim() only removes the ASCII space, so btrim()
# is given this set; it strips characters without running a regular expression.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_key(c: Column | str) -> Column:
    """Trimmed, lower-cased text used as a matching key."""
    return F.lower(strip_ws(c))


def slug(c: Column | str) -> Column:
    """Lower-case and replace every character outside a-z and 0-9 by one underscore."""
    return F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]", "_")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))
