"""Removing lines that many documents repeat.

Long lines found in several documents are boilerplate: every copy goes but
one.  The repeated lines are kept in an index rather than a table: a minimal
perfect hash gives each line its own place in dense arrays of fingerprints,
document counts and keepers, without storing any line.  The index is cut into
shards of bounded size.  Line hashes travel to their shard, each shard in
several places, so neither a large index nor one very common line has to fit
one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.batches import limit_batches
from headcount.llm.words import mix
from headcount.session import stage
from headcount.sources.folder import read_dataset

SPACES = " \t\n\x0b\x0c\r"
SHARD_LINES = 100_000  # lines in a shard of the index, about 2 MB
PLACES = 16  # tasks among which the lines of one shard are dealt


def line_keys(lines: list[str], least_chars: int) -> tuple[list[int], np.ndarray]:
    """Positions of the lines that are long enough, and a 128-bit hash of each as two numbers.

    Lines are compared without white space at the ends and with A-Z lower-cased.
    """
    at, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= least_chars and len(line := line.strip(SPACES)) >= least_chars:
            at.append(i)
            digests.append(xxhash.xxh3_128_digest(line.encode().lower()))
    return at, np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)


class LineIndex:
    """Minimal perfect hash over distinct line hashes with arrays beside it.

    Each level has a bit for every place that exactly one remaining line
    hashes to; the others go on to the next level.  A line's place in the
    arrays is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.sizes, self.words, self.fingerprints, self.counts, self.keepers = sizes, words, fingerprints, counts, keepers
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _spot(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(first ^ mix(second + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        a, b = first.view(np.uint64), second.view(np.uint64)
        left, sizes, bits = np.arange(len(a)), [], []
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            spot = cls._spot(a[left], b[left], len(sizes), size)
            alone = np.bincount(spot, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            left = left[~alone[spot]]
        flat = np.concatenate(bits) if bits else np.zeros(0, bool)
        index = cls(np.array(sizes, np.int64), np.packbits(flat, bitorder="little").view("<u8"), a, counts, keepers)
        place = index.places(a, b)
        order = np.empty_like(place)
        order[place] = np.arange(len(place))
        index.fingerprints, index.counts, index.keepers = a[order], counts[order], keepers[order]
        return index

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Each line's place in the arrays; -1 or any other place for lines that are not indexed."""
        place, left, offset = np.full(len(a), -1), np.arange(len(a)), 0
        for level, size in enumerate(self.sizes.tolist()):
            spot = self._spot(a[left], b[left], level, size) + offset
            word, bit = self.words[spot >> 6], (spot & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            rank = self.before[spot >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            place[left[here]] = rank[here]
            left, offset = left[~here], offset + size
        return place

    def keeper(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is indexed, and the document that keeps it."""
        a, b = first.view(np.uint64), second.view(np.uint64)
        place = self.places(a, b)
        found = place >= 0
        found[found] = self.fingerprints[place[found]] == a[found]
        return found, self.keepers[np.where(found, place, 0)]

    def to_bytes(self) -> bytes:
        head = np.array([len(self.sizes), len(self.words), len(self.fingerprints)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.sizes, self.words, self.fingerprints, self.counts, self.keepers))

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        levels, words, n = np.frombuffer(data, "<i8", 3)
        cuts = np.cumsum([3, levels, words, n, n])
        whole = np.frombuffer(data, "<i8")
        sizes, words, prints, counts, keepers = np.split(whole[3:], cuts[1:] - 3)
        return cls(sizes, words.view("<u8"), prints.view("<u8"), counts, keepers)


def _long_lines(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = line_keys(text.split("\n"), least_chars)[1]
                if len(found):
                    keys.append(np.unique(found, axis=0) if len(found) > 1 else found)
                    ids.append(np.full(len(keys[-1]), doc_id))
            both = np.concatenate(keys)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), pa.array(np.concatenate(ids))], names=["first", "second", "doc_id"])

    return run


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    index = LineIndex.build(*(rows[c].to_numpy(np.int64) for c in ("first", "second", "n_docs", "keeper")))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "index": [index.to_bytes()]})


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, each shard's index before its lines."""
    shard, index = None, None
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        cuts = np.flatnonzero(np.diff(shards)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shards)]):
            if a == b:
                continue
            if shards[a] != shard:
                shard, index = shards[a], None
            part = batch.slice(a, b - a)
            is_index = part.column("index").is_valid().to_numpy(zero_copy_only=False)
            if is_index.any():
                index = LineIndex.from_bytes(part.column("index")[int(is_index.argmax())].as_py())
            lines = part.filter(pa.array(~is_index))
            if index is None or not lines.num_rows:
                continue
            found, keeper = index.keeper(lines.column("first").to_numpy(), lines.column("second").to_numpy())
            yield lines.select(["doc_id", "first"]).filter(pa.array(found & (keeper != lines.column("doc_id").to_numpy())))


def _without_lines(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
                lines = (text or "").split("\n")
                out: set[int] = set()
                if gone:
                    at, keys = line_keys(lines, least_chars)
                    out = {i for i, k in zip(at, keys[:, 0].tolist()) if k in set(gone)} if len(gone) < 9 else set(np.array(at)[np.isin(keys[:, 0], gone)].tolist())
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in out) if out else text or "")
                totals.append(len(lines))
                dropped.append(len(out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"]
            )

    return run


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` before and ``n_dropped``.

    A line counts as repeated when it has ``least_chars`` characters and
    ``least_docs`` documents hold it; it stays in the largest doc_id only, each
    time it occurs there.  Needs ``doc_id`` (whole numbers) and ``text``; other
    columns are ignored.  A null text is one empty line.  Rows that repeat an
    id count as one document.  Rows without an id keep all their lines and do
    not count.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = stage(docs.dropna().mapInArrow(_long_lines(least_chars), "first long, second long, doc_id long"), "lines")
    repeated = stage(
        lines.distinct().groupBy("first", "second").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).filter(F.col("n_docs") >= least_docs), "repeated"
    )
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    shard = F.pmod("second", F.lit(shards)).cast("int").alias("shard")
    index = stage(repeated.select(shard, "*").groupBy("shard").applyInPandas(_build_shard, "shard int, index binary"), "line-index")

    dealt = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))).alias("place"), *[F.lit(None).cast("long").alias(c) for c in lines.columns], "index")
    rows = lines.select(shard, F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)).cast("int").alias("place"), "*", F.lit(None).cast("binary").alias("index"))
    gone = (
        dealt.union(rows)
        .repartition("shard", "place")
        .sortWithinPartitions("shard", F.col("index").isNull())
        .mapInArrow(_probe, "doc_id long, first long")
        .groupBy("doc_id")
        .agg(F.collect_set("first").alias("gone"))
    )
    return docs.join(gone, "doc_id", "left").mapInArrow(_without_lines(least_chars), "doc_id long, text string, n_lines long, n_dropped long")


def line_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that others repeat."""
    return drop_repeated_lines(read_dataset(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
