"""Language identification by the nearest of several centroids per language.

A text is a vector of character n-gram frequencies, weighted by how few
texts hold each n-gram and scaled to length one.  The labelled texts of each
language are clustered, so a language written in several ways has a centroid
for each; a text gets the language of the centroid at the smallest angle.  A
text much farther from every centroid than learned texts of its length ever
are is rejected as none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from headcount.llm.batches import limit_batches
from headcount.sources.folder import read_dataset

SIZE = 1 << 13  # cells that n-grams are hashed to
CLUSTERS = 4
PARTS = 256  # of each language, to pick a sample from
SAMPLE = 500  # labelled texts that are learned from, per language
MARGIN = 0.25  # share of the lowest similarity seen in learning below which a text is rejected

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's one, two and three-letter sequences by cell; None if it has no letter.

    Case is ignored, and whatever is not a letter counts as a space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    is_letter = letters()[codes]
    if not is_letter.any():
        return None
    c = np.where(is_letter, codes, 32).astype(np.uint32)
    c = np.concatenate([[32], c[(c != 32) | np.append(True, c[:-1] != 32)], [32]]).astype(np.uint32)
    one = (c * np.uint32(2654435761)) ^ np.uint32(0x3C6EF372)
    two = (one[:-1] * np.uint32(2246822519)) ^ one[1:]
    three = (two[:-1] * np.uint32(3266489917)) ^ one[2:]
    total = np.zeros(SIZE, dtype=np.int64)
    for grams in (one, two, three):
        total += np.bincount((grams * np.uint32(668265263)) >> np.uint32(19), minlength=SIZE)
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=-1), 1)).astype(int).clip(0, 31)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    weights: np.ndarray  # of each cell
    centroids: np.ndarray
    floors: np.ndarray  # lowest similarity that is not rejected, by length class

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        rows = counts.astype(np.float32)
        np.log1p(rows, out=rows)
        rows *= self.weights
        return _unit(rows)

    def nearest(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity and rejection of each row of n-gram counts."""
        likeness = self.vectors(counts) @ self.centroids.T
        best = likeness.argmax(axis=1)
        top = likeness[np.arange(len(best)), best].clip(0, 1)
        return [self.languages[i] for i in best], top, top < self.floors[_length_class(counts)]


def cluster(vectors: np.ndarray, n: int, turns: int = 10) -> np.ndarray:
    """Centroids of unit vectors by angle, started from vectors that are far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(n, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(turns):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = []
        for text in batch.column("text").to_pylist():
            counts = ngram_counts(text)
            at = np.flatnonzero(counts) if counts is not None else np.empty(0, np.int64)
            cells.append(np.concatenate([at, counts[at]]).astype("<u4").tobytes() if len(at) else b"")
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(cells, pa.binary())], names=["lang", "cells"])


def fit_languages(docs: DataFrame, learn: Column | None = None, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from at most ``sample`` labelled texts of each language in ``docs``.

    Needs ``doc_id``, ``text`` and ``lang``.  Rows without a language, and
    those for which ``learn`` is not true, are left out.  None if no labelled
    text has a letter.
    """
    limit_batches(docs.sparkSession)
    rows = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    rows = rows if learn is None else rows.filter(learn)
    chosen = rows.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):  # first within parts, so that no task sees all ids of a language
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample)
    chosen = chosen.select("doc_id").distinct()
    # At most ``sample`` ids for each language: small enough to send to every task.
    found = rows.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang").mapInArrow(_sparse_counts, "lang string, cells binary").toPandas()
    found = found[found["cells"].map(len) > 0].sort_values(["lang", "cells"])
    if not len(found):
        return None
    cells = [np.frombuffer(x, "<u4").reshape(2, -1) for x in found["cells"]]
    holders = np.bincount(np.concatenate([c[0] for c in cells]), minlength=SIZE)
    model = LanguageModel([], np.log((1 + len(cells)) / (1 + holders)).astype(np.float32) + 0.1, np.empty((0, SIZE), np.float32), np.zeros(32, np.float32))
    groups = found.reset_index(drop=True).groupby("lang").indices

    def counts_of(at: np.ndarray) -> np.ndarray:
        """Built when needed, so that the full rows of one language are held at a time."""
        counts = np.zeros((len(at), SIZE), np.uint32)
        for row, i in zip(counts, at):
            row[cells[i][0]] = cells[i][1]
        return counts

    for language, at in groups.items():
        centroids = cluster(model.vectors(counts_of(at)), CLUSTERS)
        model.centroids = np.vstack([model.centroids, centroids]).astype(np.float32)
        model.languages += [language] * len(centroids)
    lowest = np.ones(32)
    for at in groups.values():
        counts = counts_of(at)
        np.minimum.at(lowest, _length_class(counts), model.nearest(counts)[1])
        del counts  # before the next language's are made
    # Few texts of one length were seen, so each length also counts its neighbours'.
    around = np.min([lowest, np.append(lowest[1:], 1), np.append(1, lowest[:-1])], axis=0)
    model.floors = (MARGIN * np.where(around < 1, around, lowest.min())).astype(np.float32)
    return model


def language_column(model: LanguageModel | None) -> Column:
    """A column of ``lang_pred``, ``score`` (similarity, 0 to 1) and ``rejected`` for the column ``text``.

    A null text or one without a letter is ``und`` with score 0 and rejected;
    so is every text if there is no model.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": "und", "score": 0.0, "rejected": True}, index=range(len(texts)))
        names, scores, rejected = (out[c].to_numpy(copy=True) for c in out)
        names = names.astype(object)
        for first in range(0, len(texts) if model else 0, 256):
            counts = [ngram_counts(t) for t in texts.iloc[first : first + 256]]
            at = [i for i, c in enumerate(counts) if c is not None]
            if at:
                rows = first + np.array(at)
                names[rows], scores[rows], rejected[rows] = model.nearest(np.array([counts[i] for i in at]))
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": rejected})

    return identify(F.col("text").cast("string"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose text is in one of the languages that its labels name."""
    return docs.filter(~language_column(fit_languages(docs))["rejected"])


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks documents that nothing was learned from.
    """
    docs = read_dataset(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(fit_languages(docs, ~held_out)).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
