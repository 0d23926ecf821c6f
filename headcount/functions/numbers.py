"""Integer text parsing as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headcount.functions.text import WHITESPACE_CLASS

# Surrounding whitespace, then an optional sign and ASCII digits where single
# underscores may stand between two digits.  The number is captured and
# rewritten behind a '#', so a rewritten text always differs from its input
# and one regular-expression pass both tests and extracts.
_INTEGER_TEXT = "\\A" + WHITESPACE_CLASS + "*([+-]?[0-9]+(?:_[0-9]+)*+)" + WHITESPACE_CLASS + "*\\z"


def parse_integer_text(c: Column) -> Column:
    """Parse integer text into a 64-bit integer, null when it is not one.

    Accepts surrounding whitespace, a sign, leading zeros and single
    underscores between digits.  Refuses fractions, exponents, hex, non-ASCII
    digits and values outside signed 64 bits (``try_cast`` yields null on
    overflow).
    """
    rewritten = F.regexp_replace(c, _INTEGER_TEXT, "#$1")
    digits = F.replace(F.substring(rewritten, 2, 1 << 30), F.lit("_"), F.lit(""))
    return F.when(rewritten != c, digits.try_cast("bigint"))
