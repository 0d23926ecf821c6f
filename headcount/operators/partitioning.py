"""Spreading row-wise work over the available cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None, part: bool = False) -> DataFrame:
    """Repartition round-robin when ``df`` has fewer partitions than the session's cores.

    Parsing text (regular expressions, JSON) is CPU work done row by row in
    the scan's tasks, and a file written as a single row group is read by a
    single task.  A large input already has more splits than cores, so
    nothing is added there; only a small or unsplittable input pays one
    round-robin shuffle to use every core.  With ``part``, ``df`` is a scan
    filtered to a small part of a table.  That part may lie in few row groups,
    however many partitions the table has, so its rows are always dealt anew.
    ``df`` must be a plain file scan, filtered at most: asking anything else for
    its partitions would run the jobs before it.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # a session without RDD access (Spark Connect) keeps the scan's split
        return df
    if partitions >= target and not part:
        return df
    return df.repartition(max(target, partitions))
