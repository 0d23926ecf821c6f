"""Documents whose word shingles overlap: an exact set-similarity join.

Two documents link when the shingles they share are at least ``threshold``
per cent of the shingles of both.  The join finds every such link without
comparing all pairs:

* Documents with equal sets are folded into one first.
* Every set is put into one global order, rarest shingles first.  Linked
  documents must then share ``m`` shingles within a short prefix of each, for
  any ``m`` the document's prefix was lengthened for.
* Each document picks its own ``m``.  Where its prefix holds only rare
  shingles, one match is enough.  Where they are common, every match would
  bring in many candidates, so the prefix is lengthened step by step as long
  as asking for one more match saves more than the longer prefix costs.  A
  pair must show the smaller ``m`` of the two before it is verified.
* Candidates are verified on the whole sets.  Large groups of near copies are
  first linked through the document nearest to what they have in common;
  afterwards only pairs that are still apart are compared.  So the work stays
  close to the size of a group, not its square, and no link between groups is
  lost.

The order uses a table of shingle counts of fixed size.  Counts that share a
cell only make the order less sharp; they never change the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headcount.llm.batches import limit_batches
from headcount.llm.components import connected_components
from headcount.llm.id_filter import mark_listed, without_ids
from headcount.llm.words import mix, shingle_set
from headcount.session import stage
from headcount.sources.folder import read_dataset

CELL_BITS = 20  # the count table has 2**20 cells, 4 MB, whatever the input
SLICES = 64  # pieces in which tasks hand over their counts
MAX_MATCHES = 8  # longest multi-match prefix that is considered
VERIFY_COST = 50.0  # reading one candidate's set, in prefix entries read

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, slice int, counts binary"
PREFIX = "doc_id long, tokens array<long>, size int, matches int"


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    """The texts one by one, so that a batch of long ones is not copied as a whole."""
    return (x.as_py() for x in batch.column("text").cast(pa.binary()))


def _profiles(width: int):
    """Size and fingerprint of each document's set, then the task's shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            sizes, first, second = [], [], []
            for text in _texts(batch):
                shingles = shingle_set(text, width)
                np.add.at(counts, (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
                sizes.append(len(shingles))
                first.append(shingles.sum(dtype=np.uint64).astype(np.int64))
                second.append(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "slice", "counts"],
            )
        none = pa.nulls(SLICES, pa.int64())
        parts = [zlib.compress(x.astype("<u4"), 1) for x in np.split(counts, SLICES)]
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "slice", "counts"],
        )

    return run


def _add_slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for frame in frames:
        for k, part in zip(frame["slice"], frame["counts"]):
            total[k] = total.get(k, 0) + np.frombuffer(zlib.decompress(part), dtype="<u4").astype(np.int64)
    yield pd.DataFrame({"slice": list(total), "counts": [x.astype("<i8").tobytes() for x in total.values()]})


def _count_table(profiles: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur, as steps of an eighth of a power of two."""
    slices = profiles.filter("slice is not null").select("slice", "counts")
    rows = slices.repartition("slice").mapInPandas(_add_slices, "slice int, counts binary").collect()
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for k, part in rows:
        step = len(counts) // SLICES
        counts[k * step : (k + 1) * step] = np.frombuffer(part, dtype="<i8")
    return np.round(8 * np.log2(np.maximum(counts, 1))).clip(0, 255).astype(np.uint8)


def needed_matches(frequency: np.ndarray, size: int, least: int) -> int:
    """How many prefix matches to ask for, given the estimated frequency of each
    shingle in prefix order; ``least`` is the smallest overlap of a link.

    Reading a longer prefix costs its shingles' postings; asking for m matches
    leaves at most a share of 1/m of the postings as candidates to verify.
    """
    steps = np.arange(1, min(MAX_MATCHES, least) + 1)
    postings = np.cumsum(frequency)[size - least + steps - 1]
    return int(steps[np.argmin(postings * (1 + VERIFY_COST / steps))])


def _prefixes(width: int, threshold: int, table):
    """The prefix of each document that has words, rarest shingles first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = table.value
        expected = 2.0 ** (np.arange(256) / 8)
        usual = expected[int(np.median(steps))]  # what a cell holds by chance
        expected = np.maximum(expected - usual, 0)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                shingles = shingle_set(text, width)
                size = len(shingles)
                if not size:
                    continue
                step = steps[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                tokens = np.sort((step.astype(np.uint64) << np.uint64(56)) | (mix(shingles) >> np.uint64(8)))
                least = -(-threshold * size // 100)
                matches = needed_matches(expected[(tokens >> np.uint64(56)).astype(np.int64)], size, least)
                rows.append((doc_id, tokens[: size - least + matches].view(np.int64), size, matches))
            if rows:
                kinds = (pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "tokens", "size", "matches"])

    return run


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each shingle's hash: enough to compare two sets, and three eighths less to move."""
    return (shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(shingles: pa.Scalar) -> np.ndarray:
    packed = np.frombuffer(shingles.as_buffer(), dtype=np.uint8).reshape(-1, 5)
    return np.pad(packed, ((0, 0), (0, 3))).view("<u8").ravel()


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_packed(shingle_set(t, width)) for t in _texts(batch)], pa.binary())], names=["doc_id", "shingles"]
            )

    return run


def _linked(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = _unpacked(a), _unpacked(b)
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * shared >= threshold * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verify(docs: DataFrame, pairs: DataFrame, width: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough; ``docs`` has each doc_id once."""
    pairs = stage(pairs.select("a", "b"), "candidates")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = mark_listed(docs, wanted, "wanted").filter("wanted").select("doc_id", "text").mapInArrow(_sets(width), "doc_id long, shingles binary")
    left = sets.toDF("a", "set_a")
    right = sets.toDF("b", "set_b")
    return stage(pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(_linked(threshold), "a long, b long"), "links")


def _overlap(threshold: int) -> Column:
    """Shingles that sets of a pair's sizes must share to be linked."""
    return F.ceil(F.lit(threshold) * (F.col("a_size") + F.col("b_size")) / (100 + threshold))


def _may_be_first(threshold: int) -> Column:
    """Whether a shared entry can be the first one that a linked pair shares.

    The sizes must be near enough, and the entry must leave room in both sets
    for all the shingles that the pair must share.
    """
    near = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * threshold
    overlap = _overlap(threshold)
    return near & (F.col("a_size") - F.col("a_place") >= overlap) & (F.col("b_size") - F.col("b_place") >= overlap)


def _leads(threshold: int, side: str = "") -> Column:
    """Whether an entry of a pair's smaller set can be the first one shared: most of a set must still follow it."""
    size, place = F.col(f"{side}size"), F.col(f"{side}place")
    return size - place >= F.ceil(F.lit(2 * threshold) * size / (100 + threshold))


def _candidates(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """The pairs (a, b) whose prefixes share as many entries as they were lengthened for."""
    prefixes = entries.groupBy("doc_id").agg(F.collect_list("token").alias("prefix"), F.first("matches").alias("matches"))
    sides = [prefixes.toDF(side, f"{side}_prefix", f"{side}_matches") for side in "ab"]
    shared = F.size(F.array_intersect("a_prefix", "b_prefix"))
    found = pairs.select("a", "b").distinct().join(sides[0], "a").join(sides[1], "b")
    return found.filter(shared >= F.least("a_matches", "b_matches")).select("a", "b")


def _side(entries: DataFrame, name: str, *more: str) -> DataFrame:
    return entries.select(
        "token", F.col("doc_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("place", "size", *more)]
    )


def similar_documents(docs: DataFrame, width: int = 5, threshold: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``component_id`` is the smallest doc_id reachable over links, the row's
    own included.  A text of fewer than ``width`` words is one shingle; a null
    text or one without words has none and links with nothing.  Rows that
    repeat a doc_id count as one document for links.  A row without a doc_id
    keeps a null component and links with nothing.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stage(docs.mapInArrow(_profiles(width), PROFILE), "profiles")
    table = spark.sparkContext.broadcast(_count_table(profiles))

    rows = profiles.filter("slice is null").select("doc_id", "n_shingles", "set_a", "set_b")
    same_set = ["n_shingles", "set_a", "set_b"]
    first_of = rows.filter("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))

    # Most documents are the first with their set: only the others, and what the filter takes for one, are looked up.
    firsts = first_of.select(F.col("first_id").alias("doc_id"))
    others = rows.filter("n_shingles > 0").select("doc_id").dropna().join(firsts, "doc_id", "left_anti")
    marked = mark_listed(docs.filter("doc_id is not null"), others, "other")
    prefixes_of = lambda some: marked.filter(some).select("doc_id", "text").mapInArrow(_prefixes(width, threshold, table), PREFIX)
    prefixes = prefixes_of("not other").union(prefixes_of("other").join(firsts, "doc_id", "left_semi").select("doc_id", "tokens", "size", "matches"))
    entries = prefixes.select("doc_id", "size", "matches", F.posexplode("tokens").alias("place", "token"))
    if not rows.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        docs = stage(docs.dropDuplicates(["doc_id"]), "documents")
    # The document with the fewest rarer shingles before this one has least of its own.
    per_token = Window.partitionBy("token")
    shared = stage(
        entries.withColumn("holders", F.count("*").over(per_token))
        .withColumn("centre", F.min(F.struct("place", "doc_id", "size")).over(per_token))
        .filter("holders > 1")
        .drop("holders"),
        "prefixes",
    )

    to_centre = shared.filter("centre.doc_id != doc_id").select(
        F.col("doc_id").alias("a"), F.col("place").alias("a_place"), F.col("size").alias("a_size"),
        F.col("centre.doc_id").alias("b"), F.col("centre.place").alias("b_place"), F.col("centre.size").alias("b_size"),
    )
    links = _verify(docs, _candidates(to_centre.filter(_may_be_first(threshold)), shared), width, threshold)

    groups = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    placed = shared.drop("centre").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = (
        placed.groupBy("token")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("place", "doc_id", "component")).alias("centre"))
        .filter("low != high")
        .select("token", F.col("centre.component").alias("main"))
    )
    apart = stage(placed.join(split, "token"), "apart")
    others, everyone = _side(apart.filter("component != main"), "a", "component"), _side(apart, "b", "component", "main")
    # Texts that share a part but are not similar have it behind their leading entries, which are rare, so few of them meet.
    met = others.filter(_leads(threshold, "a_")).join(everyone, "token").filter("a_size <= b_size")
    met = met.unionByName(others.join(everyone.filter(_leads(threshold, "b_")), "token").filter("a_size > b_size"))
    pairs = met.filter(
        (F.col("a_component") != F.col("b_component")) & ((F.col("b_component") == F.col("b_main")) | (F.col("a") < F.col("b"))) & _may_be_first(threshold)
    )
    more = _verify(docs, _candidates(pairs, apart), width, threshold)

    groups = connected_components(links.union(more)).select(F.col("node").alias("first_id"), "component")
    classes = first_of.join(groups, "first_id", "left").select(*same_set, F.coalesce("component", "first_id").alias("class_id"))
    return rows.join(classes, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: int = 75) -> DataFrame:
    """``docs`` with one document left of each group of linked ones: the smallest doc_id.

    All columns are kept.  Rows without a doc_id, without a text or without
    words link with nothing and stay; a repeated row stays once for each time
    it is there if its doc_id is the one kept.
    """
    groups = similar_documents(docs, width, threshold)
    return without_ids(docs, stage(groups.filter("component_id != doc_id").select("doc_id").distinct(), "near-copies"))


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents over the whole documents table."""
    return similar_documents(read_dataset(spark, folder, "documents"))
