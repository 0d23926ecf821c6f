"""Mixing sources to target weights by repeating documents a random number of times.

Each source has a rate: how often its documents should appear on average so
that the source gets its share of the mix.  Every document draws its own
number of copies from the Poisson distribution of that rate, from a hash of
its id, so the draw needs no coordination, repeats exactly, and a rate of 0.3
or 2.7 is met as well as a whole one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.session import stage
from headcount.sources.folder import read_dataset

LARGEST_RATE = 16.0  # a higher rate is the sum of several draws
STEPS = 110  # a draw above this has odds below 2**-64 at LARGEST_RATE


def poisson_steps(rate: Column) -> Column:
    """Array of the Poisson distribution function at 0, 1, ... for rates up to LARGEST_RATE."""
    start = F.struct(F.exp(-rate).alias("odds"), F.array(F.exp(-rate)).alias("steps"))

    def grow(state: Column, k: Column) -> Column:
        odds = state["odds"] * rate / k
        return F.struct(odds.alias("odds"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + odds)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, grow, lambda state: state["steps"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, growth: float = 1.0) -> DataFrame:
    """``source``, its ``size`` and the ``rate`` at which its documents should repeat.

    Size is the UTF-8 bytes of the texts and one more for each document.
    ``weights`` gives each source's share of the mix; sources it leaves out
    get none.  Without it a source's share is its size to the power
    ``exponent``, which gives small sources more than their part.  The mix is
    ``growth`` times as large as the input.  Null is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        share = F.pow("size", F.lit(exponent))
    else:
        share = F.coalesce(*[F.when(F.col("source") == k, F.lit(float(w))) for k, w in weights.items()], F.lit(0.0))
    sizes = stage(sizes.withColumn("share", share), "sources")
    total, shares = sizes.agg(F.sum("size"), F.sum("share")).first()
    return sizes.select("source", "size", (F.col("share") * ((total or 0.0) * growth / (shares or 1.0)) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row there as often as it drew, in a random order over the whole table.

    Needs ``doc_id``, ``text`` and ``source``; all columns are kept, and
    ``copy`` (from 1, replacing a column of that name) tells copies apart.
    Rows with equal ids and texts draw alike.  A row without an id draws by its text alone.
    A source that ``rates`` lacks gets no copies.  Rows move to a place given
    by a hash of id and copy, so a hot source is spread over all partitions,
    and stand in the order of these places whatever the number of partitions.
    """
    rates = rates.select(
        F.col("source").alias("of"),
        F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("int").alias("draws"),
        "rate",
    ).withColumn("steps", poisson_steps(F.col("rate") / F.col("draws")))
    rows = docs.drop("copy").select(F.struct("*").alias("row"), F.col("source").alias("from"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"))

    def drawn(so_far: Column, i: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64("key", i), 11) * F.lit(2.0**-53)
        return so_far + F.size(F.filter("steps", lambda step: step <= chance))

    copies = F.when(F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), drawn)).otherwise(0)
    repeated = (
        rows.join(rates, F.col("from").eqNullSafe(F.col("of")))
        .select("row", "key", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))).alias("copy"))
        .withColumn("place", F.xxhash64("key", "copy", F.lit("place")))
    )
    order = ["place", F.xxhash64("row")]
    return repeated.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*", "copy")


def mixed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table mixed so that small sources count for more."""
    docs = read_dataset(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs))
