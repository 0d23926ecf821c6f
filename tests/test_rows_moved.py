"""How much is written, moved and shared out while rows are checked."""

from __future__ import annotations

import random
from pathlib import Path

from headcount.operators import keys
from headcount.operators.partitioning import spread
from headcount.session import work_folder


def _lines(spark, n: int):
    """Export lines made up for these tests; every fifth takes the id of the one before."""
    chance = random.Random(5)
    name = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=80))
    rows = [("a.csv", i, f"{i - (i % 5 == 4)},{name()},2021-07-27T16:02:08Z,1,1") for i in range(n)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1)


def test_part_of_a_large_table_uses_every_core(spark):
    path = work_folder(spark, "test-table")
    spark.range(0, 6000, numPartitions=12).write.parquet(path)
    few = spread(spark.read.option("maxPartitionBytes", 1).parquet(path).filter("id < 400"), min_partitions=4, part=True)
    shares = few.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(shares) == 400 and sum(n > 0 for n in shares) >= 4
