"""Vectors stored as short codes: one byte for each part, pointing into a learned codebook.

Vectors become integers and are cut into equal parts.  For every part position
a codebook is learned by k-means, and a vector's code names the nearest entry
of each part.

Nearest entries are found on Walsh-Hadamard coefficients.  The transform of a
part keeps squared distances up to a known factor and gathers most of the
difference between two parts in the first coefficients, those with the fewest
sign changes.  So the sums over the first few rule out most entries, and only
the rest are summed to the end.  Everything is computed in whole numbers: the
same table always gives the same codes, however it is partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.batches import limit_batches
from headcount.session import stage
from headcount.sources.folder import read_dataset

SCALE = 4096  # integer steps in 1.0
LARGEST = 1 << 22  # integers beyond it count as it, so that no sum of squares leaves 64 bits
ROWS = 8192  # vectors compared at a time
STEP = 2  # coefficients summed between two eliminations


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def as_integers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` integers for each vector, zeros where it is shorter."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).clip(-LARGEST, LARGEST)
    rows = np.zeros((len(lengths), width), dtype=np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The coefficients of each row, zero-padded to a power of two, fewest sign changes first."""
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    signs = signs[np.argsort((np.diff(signs, axis=1) != 0).sum(axis=1), kind="stable")]
    return np.pad(rows, ((0, 0), (0, size - rows.shape[1]))) @ signs.T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry's number, the lower one of equals, and the squared distance.

    Squared differences of coefficients are summed for all pairs at first.
    After every few coefficients, each part's most promising entry is measured
    whole; entries whose sum is already greater are out.
    """
    x, c = walsh_hadamard(parts), walsh_hadamard(entries)
    size = x.shape[1]
    at, entry = (a.ravel() for a in np.indices((len(x), len(c))))
    total = np.zeros(len(at), dtype=np.int64)
    for first in range(0, size, STEP):
        part = slice(first, first + STEP)
        total = total + ((x[at, part] - c[entry, part]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        if first + STEP < size and len(at) > len(x):
            least = np.minimum.reduceat(total, starts)
            leads = np.flatnonzero(total == least[at])
            leads = leads[np.append(True, at[leads][1:] != at[leads][:-1])]
            rest = slice(first + STEP, None)
            bound = least + ((x[at[leads], rest] - c[entry[leads], rest]) ** 2).sum(axis=1)
            stay = total <= bound[at]
            at, entry, total = at[stay], entry[stay], total[stay]
    least = np.minimum.reduceat(total, np.flatnonzero(np.append(True, at[1:] != at[:-1])))
    found = np.flatnonzero(total == least[at])
    found = found[np.append(True, at[found][1:] != at[found][:-1])]
    return entry[found], least // size


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            rows = batch.slice(first, ROWS)
            yield rows, as_integers(rows.column("vector"), width)


def _sums(codebooks: np.ndarray):
    """Count and component sums of the parts next to each entry, over one task."""
    n_parts, n_entries, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((n_parts, n_entries), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for _, rows in _blocks(batches, n_parts * size):
            for i in range(n_parts):
                part = rows[:, i * size : (i + 1) * size]
                entry = nearest(part, codebooks[i])[0]
                counts[i] += np.bincount(entry, minlength=n_entries)
                np.add.at(sums[i], entry, part)
        part, entry = np.nonzero(counts)
        totals = np.column_stack([counts[part, entry], sums[part, entry]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(list(totals), pa.list_(pa.int64()))], names=["part", "entry", "totals"]
        )

    return run


def _codes(codebooks: np.ndarray):
    n_parts, _, size = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _blocks(batches, n_parts * size):
            found = [nearest(rows[:, i * size : (i + 1) * size], codebooks[i]) for i in range(n_parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            errors = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors, pa.int64())], names=["key", "code", "error"])

    return run


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of ``parts`` x ``entries`` x components, as integers.

    They start as the parts of the vectors with the smallest keys.  Each round
    gives every part of every vector to its nearest entry and moves the entry
    to the mean of its parts, rounded down; an entry without parts stays.  Only
    sums per entry are shuffled.  Vectors shorter than the longest one count as
    ending in zeros.  Fewer vectors than ``entries`` make as many entries as
    vectors; none make none.  At most 256 entries fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    limit_batches(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(usable(F.col("vector")))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    size = -(-longest // parts)
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()
    start = as_integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts * size)
    codebooks = start.reshape(len(first), parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if codebooks.size else 0):
        totals = rows.mapInArrow(_sums(codebooks), "part int, entry int, totals array<long>")
        summed = totals.groupBy("part", "entry").agg(*[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(size + 1)])
        for part, entry, count, *sums in summed.collect():
            codebooks[part, entry] = [s // count for s in sums]
    return codebooks


def encode(vectors: DataFrame, key: str, vector: str, codebooks: np.ndarray) -> DataFrame:
    """``key``, ``code`` (one byte for each part) and ``error``, the squared distance in integer steps.

    Rows whose vector is null or holds a null or a number that is not finite
    are left out.  Repeated rows are coded alike.  Vectors shorter than the
    codebooks' count as ending in zeros.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).filter(usable(F.col("vector")))
    kind = rows.schema["key"].dataType.simpleString()
    if not codebooks.size:
        return rows.select("key", F.repeat(F.lit("\0"), codebooks.shape[0]).cast("binary").alias("code"), F.lit(0).cast("long").alias("error"))
    return rows.mapInArrow(_codes(codebooks), f"key {kind}, code binary, error long")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, to tell whether two runs learned the same codebooks."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, with the error of all embeddings under its label."""
    table = read_dataset(spark, folder, "embeddings").select(F.struct("vec_id", "label").alias("id"), "vec_id", "embedding")
    codebooks = learn_codebooks(table, "vec_id", "embedding")
    codes = stage(encode(table, "id", "embedding", codebooks).select("key.*", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
