"""Reproducible shuffling of rows into shards.

Rows get global numbers in doc_id order.  A keyed permutation of those numbers
gives each row its place in the shuffled order, and the place gives shard and
slot.  So shard and slot of any row number can be computed without a lookup,
and the same table with the same seed is always dealt out alike.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headcount.operators.numbering import numbered
from headcount.session import stage
from headcount.sources.folder import read_dataset

ROUNDS = 6
MAX_WALK = 64


def permuted(number: Column, total: int, seed: int) -> Column:
    """The place of a row number under a keyed permutation of 0 to ``total`` - 1.

    A Feistel network: the number is written as a pair (left, right) below a
    grid of about sqrt(total) by sqrt(total), and in turn each half is shifted
    by a hash of the other.  The grid may hold a few places beyond ``total``;
    a number that lands there is permuted again until it is back (cycle
    walking).  Such a walk cannot be longer than the places beyond ``total``,
    and when those are many, each step's odds of staying out are below one in
    MAX_WALK.
    """
    rows = math.isqrt(max(total - 1, 0)) + 1
    columns = -(-max(total, 1) // rows)

    def once(value: Column) -> Column:
        def turn(pair: Column, i: Column) -> Column:
            left, right = pair["left"], pair["right"]
            by_left = F.struct(left.alias("left"), F.pmod(right + F.pmod(F.xxhash64(left, i, F.lit(seed)), F.lit(columns)), F.lit(columns)).alias("right"))
            by_right = F.struct(F.pmod(left + F.pmod(F.xxhash64(right, i, F.lit(seed)), F.lit(rows)), F.lit(rows)).alias("left"), right.alias("right"))
            return F.when(i % 2 == 0, by_left).otherwise(by_right)

        start = F.struct(F.floor(value / columns).alias("left"), F.pmod(value, F.lit(columns)).alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda pair: pair["left"] * columns + pair["right"])

    walk = min(rows * columns - total, MAX_WALK)
    if walk < 1:
        return once(number)
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), once(number), lambda place, _: F.when(place < total, place).otherwise(once(place)))


def _dealt(rows: DataFrame, total: int, n_shards: int, seed: int) -> DataFrame:
    place = rows.withColumn("place", permuted(F.col("number"), total, seed))
    return place.select("row.*", F.pmod("place", F.lit(n_shards)).cast("int").alias("shard"), F.floor(F.col("place") / n_shards).alias("slot"))


def shard_rows(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """All columns and rows of ``docs`` with their ``shard`` (from 0) and ``slot``.

    Shards differ by one row at most, and each one's slots run from 0 without
    a gap.  Needs ``doc_id`` and ``text``; null ids come first, and rows that
    repeat an id are ordered by a hash of their text, then as they are stored.
    Columns of the input that are named ``shard`` or ``slot`` are replaced.
    With fewer rows than shards some shards stay empty.
    """
    rows, total = numbered(docs.drop("shard", "slot"), [F.col("doc_id"), F.xxhash64("text")])
    return _dealt(rows, total, n_shards, seed)


def _positions(stored: DataFrame) -> tuple[DataFrame, int]:
    """``row`` (all columns as one struct) and its ``number`` in the stored files, and how many numbers there are.

    A file's rows follow those of the files before it by path.  Only the
    number of rows of each file is computed beforehand, so no text is moved.
    """
    place = stored.metadataColumn("_metadata")
    path, row = place["file_path"], place["row_index"]
    files = stored.groupBy(path.alias("path")).agg((F.max(row) + 1).alias("n"))
    before = F.sum("n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    files = stage(files.select(F.xxhash64("path").alias("file"), before.alias("before"), "n"), "files")
    total = files.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = stored.select(F.struct("*").alias("row"), F.xxhash64(path).alias("file"), row.alias("within"))
    return rows.join(files.drop("n"), "file").select("row", (F.col("before") + F.col("within")).alias("number")), total


def shard_files(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, each shard's rows together and in slot order, ready to be written.

    Made for large stored tables: rows are numbered as they stand in the
    files, so each text moves once, and the same files are dealt out alike on
    any cluster.  If ``docs`` is only a part of a stored table, the rows left
    out leave their slots empty.  A table that is not read from Parquet files
    is written to the shared folder first.  Columns of the input that are
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    try:
        rows, total = _positions(docs)
    except AnalysisException:  # no positions: not read from Parquet files
        rows, total = _positions(stage(docs, "documents"))
    return _dealt(rows, total, n_shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


def shard_assignment_query(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its stored size and the checksum of its text.

    A null text counts as an empty one.  ``law`` says what the shards keep:
    equal numbers of rows.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_dataset(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64("text").alias("text")
    )
    return shard_rows(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
