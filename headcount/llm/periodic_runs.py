"""Stretches of a text that repeat the same few words, or the same long passage, over and over.

A run is a stretch of words with a smallest period: words that far apart are
the same.  It counts if it is long for its period, and it reaches as far as
the repetition goes.

Short periods are found by comparing the text with itself, shifted by each of
them.  For longer ones, scales of doubling width are searched.  On a scale of
width w, for periods from w to 2w, grams of 2w words are hashed.  No gram of
that length occurs twice within one period of a run, and the least hash of any
w neighbouring grams comes again exactly one period later.  So it is enough to
pair each window minimum with the next equal one: their distance is the
period, and the run is what is left when the pair is extended both ways.
Texts without runs have almost no such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.llm.batches import limit_batches
from headcount.llm.words import mix, pieces, word_hashes

TIMES = 4  # a run holds its period this often
LEAST = 6  # and has so many words
FIRST_SCALE = 8  # shorter periods are searched by shifting
JOINED = 1 << 20  # bytes of short texts searched together

RUNS = "runs array<struct<start:long,length:long,period:long>>"
RUN_FIELDS = [pa.field(name, pa.int64()) for name in ("start", "length", "period")]


def _over_windows(of, values: np.ndarray, width: int) -> np.ndarray:
    """``of`` (minimum or maximum) over every window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = of(values[:-step], values[step:])
        step *= 2
    return values


def _window_minima(grams: np.ndarray, width: int) -> np.ndarray:
    """Places whose gram is the least of some window around them, equal ones included."""
    least = _over_windows(np.minimum, grams, width)
    best = _over_windows(np.maximum, np.pad(least, width - 1), width)
    return np.flatnonzero(best == grams)


def _same_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal; reads little more than these."""
    done, step = 0, 64
    size = min(len(a), len(b))
    while done < size:
        unequal = np.flatnonzero(a[done : min(done + step, size)] != b[done : min(done + step, size)])
        if len(unequal):
            return done + int(unequal[0])
        done, step = done + step, step * 2
    return size


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a run of ``period`` has no smaller one, which would divide it."""
    for part in range(2, period + 1):
        if period % part == 0:
            shift = period // part
            if np.array_equal(words[start : start + period], words[start + shift : start + shift + period]):
                return False
    return True


def _shifted(words: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that equal the text ``period`` words later, long enough for a run."""
    same = np.zeros(len(words) - period + 2, dtype=bool)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    enough = ends - starts >= max(LEAST, TIMES * period) - period
    return zip(starts[enough].tolist(), ends[enough].tolist())


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as word hashes, by start, then period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    marks = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(0xA0761D6478BD642F))  # end each text and occur once
    words = np.concatenate([x for text, mark in zip(texts, marks) for x in (text, [mark])] or [np.empty(0, np.uint64)]).astype(np.uint64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    found: list[tuple[int, int, int]] = []

    for period in range(1, min(FIRST_SCALE, len(words))):
        found += [(s, e - s + period, period) for s, e in _shifted(words, period) if _is_smallest(words, s, period)]

    # Grams of the texts that are long enough for the scale, and where these stand among all words.
    grams, places = words, np.arange(len(words))
    owners = np.repeat(np.arange(len(texts)), sizes + 1)
    held, width = 1, FIRST_SCALE
    while len(grams):
        enough = sizes[owners] >= TIMES * width
        grams, places, owners = grams[enough], places[enough], owners[enough]
        if not len(grams):
            break
        while held < 2 * width:
            later = np.pad(grams[held:], (0, min(held, len(grams))))
            grams = grams * (mix(np.array([held], np.uint64)) | np.uint64(3)) + later
            held *= 2
        at = _window_minima(grams, width)
        at = at[np.argsort(grams[at], kind="stable")]
        lag = np.diff(at)
        pair = np.flatnonzero((np.diff(grams[at]) == 0) & (lag >= width) & (lag < 2 * width))
        last = (0, 0)  # period and end of the run found before
        for period, place in sorted(zip(lag[pair].tolist(), places[at[pair]].tolist())):
            if last[0] == period and place < last[1]:
                continue
            end = place + _same_until(words[place:], words[place + period :])
            start = place - _same_until(words[:place][::-1], words[: place + period][::-1])
            last = (period, end)
            if end - start >= (TIMES - 1) * period and _is_smallest(words, start, period):
                found.append((start, end - start + period, period))
        width *= 2

    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted((s, n, p) for s, n, p in found):
        owner = int(np.searchsorted(begins, start, "right")) - 1
        runs[owner].append((start - int(begins[owner]), length, period))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in runs]


def collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text, one space between them, without those that repeat the first period of a run."""
    repeats = sorted((start + period, start + length) for start, length, period in runs)
    kept, number = [], 0
    for piece in pieces(text):
        words = piece.split()
        here, at = [], 0
        for first, end in repeats:
            here += words[at : max(first - number, at)]
            at = max(at, end - number)
        number += len(words)
        here += words[at:]
        if here:
            kept.append(b" ".join(here))
    return b" ".join(kept)


def _groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in order, joined to groups of about ``JOINED`` bytes."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= JOINED:
            yield group
            group, size = [], 0
    if group:
        yield group


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rest = batch
        for group in _groups([x.as_py() or b"" for x in batch.column("text").cast(pa.binary())]):
            rows, rest = rest.slice(0, len(group)), rest.slice(len(group))
            runs = runs_of([word_hashes(text) for text in group])
            ends = np.cumsum([0] + [len(r) for r in runs])
            values = np.array([x for r in runs for x in r], dtype=np.int64).reshape(-1, 3)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in values.T], fields=RUN_FIELDS))
            texts = pa.array([collapsed(t, r) for t, r in zip(group, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, texts], names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed`` for every row of ``docs``.

    A run holds its smallest period at least four times and has six words or
    more.  ``runs`` is in order of start, then period; runs of different
    periods may overlap.  ``collapsed`` is the text with each run cut down to
    its first period, its words parted by one space.  Words are told apart by
    64-bit hashes.  A null text, an empty one or one without words has no runs
    and an empty ``collapsed``; repeated rows give repeated results; columns
    other than ``doc_id`` and ``text`` are ignored; an empty table gives an
    empty result.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_search, f"doc_id {kind}, {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of runs of one length the first is taken, then the one of smaller period.
    ``exponent_milli`` is how often the run holds its period, in thousandths.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
