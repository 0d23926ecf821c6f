"""ISO-8601 datetime text to instants, as Spark column expressions.

Hire times are stored as the text that was accepted.  Validation and every
report read them through the same parser, so a hire that passed validation
is always counted.

Accepted text, after every ``Z`` is replaced by ``+00:00``:

* a date ``YYYY-MM-DD``, ``YYYYMMDD``, ``YYYY-Www``, ``YYYY-Www-D``,
  ``YYYYWww`` or ``YYYYWwwD`` (year 1 or later, real dates and ISO weeks);
* optionally one separator character of any kind and a time ``HH``,
  ``HH:MM``, ``HH:MM:SS``, ``HHMM`` or ``HHMMSS``, optionally followed by
  ``.`` or ``,`` and digits: a fraction of a second, also where the seconds
  or minutes are left out (six digits are kept);
* optionally, after the time, an offset: ``+`` or ``-`` and any such time.

Hours run 0-23 and minutes and seconds 0-59.  Text without an offset is
UTC.  All arithmetic is done in ``TIMESTAMP_NTZ`` so the session time zone
cannot change a result.

The shape is checked and cut into parts by one regular expression; ranges
and calendar validity are then checked with arithmetic on the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.columns import evaluate_once

_D2 = "([0-9]{2})"
_DATE = (
    "([0-9]{4})(?:"                              # 1     year
    + "-" + _D2 + "-" + _D2                      # 2-3   -MM-DD
    + "|" + _D2 + _D2                            # 4-5   MMDD
    + "|-W" + _D2 + "(?:-([0-9]))?"              # 6-7   -Www[-D]
    + "|W" + _D2 + "([0-9])?)"                   # 8-9   Www[D]
)
_CLOCK = _D2 + "(?::" + _D2 + "(?::" + _D2 + ")?|" + _D2 + _D2 + "?)?(?:[.,]([0-9]+))?"  # HH, :MM, :SS, MM, SS, fraction
_TIME = _CLOCK                                   # 10-15
_OFFSET = "([+-])" + _CLOCK                      # 16-22
ISO_DATETIME_PATTERN = "(?s)\\A" + _DATE + "(?:." + _TIME + "(?:" + _OFFSET + ")?)?\\z"

# Parts, in order: year, month, day, week, weekday, hour, minute, second,
# fraction, offset sign, offset hours, offset minutes, offset seconds,
# offset fraction.  Absent parts come out empty.  The leading '#' makes a
# rewritten text always differ from its input (a matching input starts with
# a digit), so one regular-expression pass both tests and cuts the text.
_PARTS_TEMPLATE = "#$1|$2$4|$3$5|$6$8|$7$9|$10|$11$13|$12$14|$15|$16|$17|$18$20|$19$21|$22"


def iso_datetime_parts(text: Column) -> Column:
    """The 14 text parts of an ISO-8601 datetime, or null when its shape is wrong."""
    normalised = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    rewritten = F.regexp_replace(normalised, ISO_DATETIME_PATTERN, _PARTS_TEMPLATE)
    return F.when(rewritten != normalised, F.split(F.substring(rewritten, 2, 1 << 30), "\\|", -1))


def _int_part(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit("")).cast("int")


def _micros(fraction: Column) -> Column:
    return F.coalesce(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("int"), F.lit(0))


_PART_NAMES = ["y", "mo", "d", "w", "wd", "h", "mi", "s", "us", "sign", "oh", "om", "os", "ous"]


def with_iso_datetime(
    df: DataFrame, source: str, utc: str | None = None, local: str | None = None, fence: bool = False
) -> DataFrame:
    """Add the UTC instant and/or the wall-clock time of an ISO-8601 text column.

    Both are ``TIMESTAMP_NTZ``, null when the text is not valid.  ``local``
    is the date and time as written; ``utc`` subtracts the written offset.

    The parse runs as a few narrow projections, each reading the previous
    one's columns, so the regular expression is evaluated once per row and
    the generated code stays small.  The optimizer pushes a row filter on
    the result down through those projections by copying the whole parse
    into it; callers that filter rows on the result pass ``fence=True``
    (see ``functions.columns.evaluate_once``).  Aggregations and staged
    writes need no fence.
    """
    p = "__iso_"
    c = lambda name: F.col(p + name)
    base = df.columns
    out = df.withColumn(p + "parts", iso_datetime_parts(F.col(source)))
    parts = c("parts")
    ints = {
        "y": _int_part(parts, 0), "mo": _int_part(parts, 1), "d": _int_part(parts, 2),
        "w": _int_part(parts, 3), "wd": F.coalesce(_int_part(parts, 4), F.lit(1)),
        "h": F.coalesce(_int_part(parts, 5), F.lit(0)), "mi": F.coalesce(_int_part(parts, 6), F.lit(0)),
        "s": F.coalesce(_int_part(parts, 7), F.lit(0)), "us": _micros(F.nullif(F.get(parts, 8), F.lit(""))),
        "sign": F.get(parts, 9),
        "oh": F.coalesce(_int_part(parts, 10), F.lit(0)), "om": F.coalesce(_int_part(parts, 11), F.lit(0)),
        "os": F.coalesce(_int_part(parts, 12), F.lit(0)), "ous": _micros(F.nullif(F.get(parts, 13), F.lit(""))),
    }
    out = out.select(*base, parts.isNotNull().alias(p + "shape"), *[v.alias(p + k) for k, v in ints.items()])

    # The ISO year has as many weeks as the week number of 28 December.
    jan4 = F.make_date(c("y"), F.lit(1), F.lit(4))
    week_ok = c("w").between(1, 53) & c("wd").between(1, 7) & (c("w") <= F.weekofyear(F.make_date(c("y"), F.lit(12), F.lit(28))))
    week_date = F.date_add(F.date_sub(jan4, F.weekday(jan4)), (c("w") - 1) * 7 + (c("wd") - 1))
    calendar_day = F.try_make_timestamp_ntz(c("y"), c("mo"), c("d"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    date = (
        F.when(~c("shape") | (c("y") < 1), None)
        .when(c("w").isNotNull(), F.when(week_ok, week_date))
        .otherwise(calendar_day)
    )
    in_range = (
        c("h").between(0, 23) & c("mi").between(0, 59) & c("s").between(0, 59)
        & c("oh").between(0, 23) & c("om").between(0, 59) & c("os").between(0, 59)
    )
    clock_micros = ((c("h") * 60 + c("mi")) * 60 + c("s")).cast("bigint") * 1000000 + c("us")
    offset_micros = ((c("oh") * 60 + c("om")) * 60 + c("os")).cast("bigint") * 1000000 + c("ous")
    signed = F.when(c("sign") == "-", -offset_micros).otherwise(offset_micros)
    out = out.select(
        *base,
        F.when(in_range, F.timestamp_add("MICROSECOND", clock_micros, date.cast("timestamp_ntz"))).alias(p + "local"),
        signed.alias(p + "offset"),
    )
    derived = {p + "local_": c("local"), p + "utc": F.timestamp_add("MICROSECOND", -c("offset"), c("local"))}
    if fence:
        out = evaluate_once(out.select(*base, p + "local", p + "offset"), derived)
    else:
        out = out.select(*base, *[v.alias(k) for k, v in derived.items()])
    wanted = []
    if utc:
        wanted.append(c("utc").alias(utc))
    if local:
        wanted.append(c("local_").alias(local))
    return out.select(*base, *wanted)
