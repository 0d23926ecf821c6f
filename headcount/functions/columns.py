"""Adding derived columns that are evaluated exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df`` through a one-row ``inline`` generator.

    The optimizer pushes a filter through plain projections by copying the
    filtered column's whole expression into the filter.  For an expensive
    expression (a regular expression parse, a long rule chain) that means
    evaluating it twice or more per row.  A filter on a generator's output
    cannot move beneath the generator, so columns added here are computed
    once, whatever is filtered on them later.
    """
    base = df.columns
    return df.select(*base, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
