"""Finding the rows that a long list names without moving the others.

A join would shuffle every row, with all it holds, to look up its key.  A
table of bits, one for each hash value of a key, is sent to every task instead
and tells in the scan which rows may be on the list; only those need an exact
look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPARSE = 16  # bits for each listed key, so that one in sixteen others is taken for it at most
MOST_BITS = 1 << 27  # two million words of 64 bits are sent at most; longer lists let more rows pass to the exact look


def mark_listed_rows(rows: DataFrame, listed: DataFrame, on: list[str], mark: str, count: int) -> DataFrame:
    """``rows`` with a column ``mark``: true for every row whose ``on`` is in ``listed``, and for a few others.

    ``count`` is about how many rows ``listed`` has.
    """
    bits = 1 << max(10, min(SPARSE * count, MOST_BITS).bit_length())
    cell = F.pmod(F.xxhash64(*on), F.lit(bits))
    cells = listed.select(cell.alias("__cell"))
    words = cells.groupBy(F.shiftright("__cell", 6).alias("__word")).agg(F.expr("bit_or(shiftleft(1L, int(__cell & 63)))").alias("__bits"))
    found = rows.withColumn("__word", F.shiftright(cell, 6)).join(F.broadcast(words), "__word", "left")
    marked = F.coalesce(F.getbit("__bits", cell.bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return found.withColumn(mark, marked).drop("__word", "__bits")
