"""Key rules: first valid row wins on insert, last valid row wins on upsert.

Both are aggregations by key with partial aggregation before the shuffle,
so a key that holds a large share of the rows does not pile up in one task
the way a window partitioned by key would.  Where every row needs its own
verdict, the per-key result is joined back; adaptive execution splits a
skewed key of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from headcount.operators.listed import mark_listed_rows
from headcount.session import stage

ID_EXISTS = "id already exists"
FEW = 10_000  # rows that can be sent to every task as they are


def stored_key_flags(stored: DataFrame, key: str, flag: str = "__stored") -> DataFrame:
    """Distinct ids of a stored table, renamed to ``key``, with a true ``flag``."""
    return stored.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def first_per_key(candidates: DataFrame, key: str, order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """One row per key: ``__first`` = the smallest ``struct(order)``, and ``__stored``.

    ``__stored`` is true when the key is an id of ``stored``.  Stored ids are
    never broadcast: the stored table grows with the data, so it is joined
    by a shuffle on the key, restricted to the candidate keys.
    """
    firsts = candidates.groupBy(key).agg(F.min(F.struct(*order)).alias("__first"))
    if stored is None:
        return firsts.withColumn("__stored", F.lit(False))
    # Only stored ids that are also candidates matter.  The semi join lets a
    # small load (or micro-batch) be broadcast so the stored ids are filtered
    # before any shuffle; for a large load it is the same shuffle as before.
    ids = stored.select(F.col("id").alias(key)).join(firsts.select(key), key, "left_semi")
    flags = ids.distinct().withColumn("__stored", F.lit(True))
    joined = firsts.join(flags, key, "left")
    return joined.withColumn("__stored", F.coalesce(F.col("__stored"), F.lit(False)))


def mark_first_valid(candidates: DataFrame, key: str, order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Add ``accepted``: true for the first row of each key when the key is not stored.

    ``order`` must make rows unique (add a row tag when copies are possible).
    Every other candidate row of the key is a duplicate of an existing or
    earlier accepted id.
    """
    firsts = first_per_key(candidates, key, order, stored)
    joined = candidates.join(firsts, key)
    accepted = (F.struct(*order) == F.col("__first")) & ~F.col("__stored")
    return joined.withColumn("accepted", accepted).drop("__first", "__stored")


def reject_taken_ids(ruled: DataFrame, key: str, order: list[str], row: list[str], stored: DataFrame | None = None) -> DataFrame:
    """``ruled`` with ``reason`` set where a valid row's key is stored or was taken by an earlier valid row.

    ``row`` names the columns that identify a row.  Only these, the key and
    the order are shuffled; the rows to reject are written once, so the result
    stays the same when the stored table grows.  They are looked up without
    moving the others, so reading the result again costs little more than
    reading ``ruled``.
    """
    columns = list(dict.fromkeys([key, *order, *row]))
    marked = mark_first_valid(ruled.where(F.col("reason").isNull()).select(*columns), key, order, stored)
    seen = Observation()
    taken = stage(marked.where(~F.col("accepted")).select(*row).observe(seen, F.count(F.lit(1)).alias("n")), "taken-ids")
    look_up = lambda rows: rows.join(taken.withColumn("__taken", F.lit(ID_EXISTS)), row, "left").withColumn("reason", F.coalesce("reason", "__taken")).select(*ruled.columns)
    if seen.get["n"] <= FEW:
        return look_up(ruled)
    near = mark_listed_rows(ruled, taken, row, "__near", seen.get["n"])
    return near.where(~F.col("__near")).select(*ruled.columns).unionByName(look_up(near.where("__near")))


def last_per_key(rows: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """One row per key: the values of its row with the largest ``order``."""
    latest = rows.groupBy(key).agg(F.max(F.struct(order, *values)).alias("__last"))
    return latest.select(key, *[F.col("__last")[v].alias(v) for v in values])


def upsert(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``current`` whose key ``incoming`` lacks, plus all of ``incoming``.

    ``incoming`` must hold one row per key (see ``last_per_key``).
    """
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))
