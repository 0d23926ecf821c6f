"""Text column functions: blank tests, CSV field splitting, quoting.

Everything here builds a Column from built-in Spark SQL functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.isspace() treat as whitespace:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C to U+001F, space, U+0085, no-break space
# U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and the
# ideographic space U+3000.  Written as a Java regex character class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

_BLANK_PATTERN = "\\A" + WHITESPACE_CLASS + "*\\z"

# One CSV field, preceded by its comma (a comma is prepended to the line so
# every field has one).  A field that opens with a double quote runs to its
# closing quote, where a doubled quote stands for one quote, and anything up
# to the next comma is appended; an unclosed quote runs to the end of the
# line.  Any other field runs to the next comma, quotes included.
# The quantifiers are possessive: nothing a quoted field has taken is given
# back, so its length needs no stack.
_CSV_FIELD = ',(?:"(?:[^"]++|"")*+(?:"[^,]*)?|[^,]*)'
_QUOTED_FIELD = '(?s)\\A"((?:[^"]++|"")*+)(?:"(.*))?\\z'


def is_blank(c: Column) -> Column:
    """True when the text is null, empty or made only of whitespace."""
    return c.isNull() | c.rlike(_BLANK_PATTERN)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of field strings.

    Comma separator, double-quote quoting with doubled quotes inside a
    quoted field, nothing trimmed.  An empty line gives an empty array; a
    null line gives null.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 0)

    def decode(token: Column) -> Column:
        body = F.substring(token, 2, 1 << 30)
        content = F.regexp_replace(F.regexp_extract(body, _QUOTED_FIELD, 1), '""', '"')
        rest = F.regexp_extract(body, _QUOTED_FIELD, 2)
        return F.when(body.startswith('"'), F.concat(content, rest)).otherwise(body)

    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.transform(raw, decode))


def field(fields: Column, index: int) -> Column:
    """The 1-based field of a split line, null when the line is shorter."""
    return F.get(fields, index - 1)


def quoted(c: Column) -> Column:
    """Wrap a value in single quotes, as reject reasons show raw text."""
    return F.concat(F.lit("'"), c, F.lit("'"))
