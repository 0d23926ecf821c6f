"""Joins against lookup tables (departments, jobs and their derivatives)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table, which the planner broadcasts while it is small.

    A side is broadcast when its estimated size (from file sizes, an upper
    bound here since lookups are only projected, filtered and aggregated) is
    below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
    repeats the check with the sizes measured at run time.  Beyond the
    threshold the join is a sort-merge join, so a lookup table that grows
    never ends up in every task's memory.
    """
    return big.join(small, on, how)
