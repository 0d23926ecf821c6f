"""Running values within a key, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_least_before(rows: DataFrame, keys: list[str], order: list[str], value: str | Column, name: str, block: int = 1000) -> DataFrame:
    """Add ``name``: the least ``value`` among the rows of the same keys that come earlier in ``order``.

    Null if there are none.  The first column of ``order`` is a whole number.
    A key's rows are cut into blocks of it; what a block starts with comes
    from one minimum per earlier block, so a key that holds a large share of
    all rows is still spread over many tasks.
    """
    rows = rows.withColumn("__block", F.floor(F.col(order[0]) / block)).withColumn("__value", value if isinstance(value, Column) else F.col(value))
    within = Window.partitionBy(*keys, "__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "__block").agg(F.min("__value").alias("__least"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, "__block", F.min("__least").over(earlier).alias("__before"))
    return (
        rows.withColumn("__within", F.min("__value").over(within))
        .join(before, [*keys, "__block"], "left")
        .withColumn(name, F.least("__within", "__before"))
        .drop("__block", "__value", "__within", "__before")
    )
