"""Consecutive row numbers over a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headcount.session import stage


def numbered(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """``row`` (all columns as one struct) and its ``number`` from 0 in ``order``, and the row count.

    The sorted rows are written once; each written partition's count, summed
    over the partitions before it, gives where its numbers begin.  No task
    sees more than one partition.
    """
    keys = [f"k{i}" for i in range(len(order) + 1)]
    keyed = rows.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in zip(keys, [*order, F.monotonically_increasing_id()])])
    placed = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("row", F.monotonically_increasing_id().alias("at"))
    placed = stage(placed, "numbered").select("row", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("within"))
    parts = stage(placed.groupBy("part").agg(F.count("*").alias("n")), "parts")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return placed.join(parts.select("part", before.alias("before")), "part").select("row", (F.col("before") + F.col("within")).alias("number")), total
