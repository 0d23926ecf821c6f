"""A quality classifier learned from trusted good texts and unlabelled ones.

Bad text is rarely labelled, so the classifier never needs it.  Unlabelled
text is a mixture of good and bad in a known proportion, the class prior, and
the loss over bad text can be written as the loss over unlabelled text less
that over its good part.  This estimate has no bias, but a flexible model can
push it below zero by memorising; whenever it gets there, learning steps back
instead of on (non-negative risk).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.words import IS_SPACE, distinct, mix, segment_hashes, window_hashes, word_bounds
from headcount.sources.folder import read_dataset

PAIRS = 256  # cells that pairs of neighbouring bytes are hashed to
SAMPLE = 8_000  # good texts and unlabelled texts that are learned from, each
GOOD = 0.7  # score from which a text counts as good

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(text: str | None) -> np.ndarray:
    """Numbers that describe how a text is written, whatever its length and language."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return np.zeros(12 + PAIRS, dtype=np.float32)
    words = segment_hashes(data[~IS_SPACE[data]], ends - starts)
    n_distinct = len(distinct(words))
    triples = window_hashes(words, 3)
    letters = _LETTER[data]
    upper = (data >= 65) & (data <= 90)
    signs = ~letters & ~IS_SPACE[data] & ~((data >= 48) & (data <= 57))
    doubled = signs[1:] & (data[1:] == data[:-1])
    numbers = [
        1.0, np.log(n) / 10, (words[1:] == words[:-1]).mean() if n > 1 else 0, 1 - len(distinct(triples)) / len(triples),
        n_distinct / n, np.log(n_distinct) / np.log(n + 1), letters.mean(), upper.sum() / max(1, letters.sum()), signs.sum() / n / 2,
        doubled.sum() / n, upper[starts].mean(), (ends - starts).mean() / 20,
    ]
    pairs = mix(data[1:].astype(np.uint64) | (data[:-1].astype(np.uint64) << np.uint64(8))) >> np.uint64(56)
    counts = np.bincount(pairs.astype(np.int64), minlength=PAIRS)
    return np.concatenate([numbers, np.sqrt(counts / max(1, counts.sum()))]).astype(np.float32)


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row of features is of a good text."""
        return 1 / (1 + np.exp(-(((rows - self.centre) / self.scale) @ self.weights).clip(-30, 30)))


def learn(good: np.ndarray, unlabelled: np.ndarray, prior: float, turns: int = 1500, rate: float = 0.02) -> QualityModel:
    """Fit a linear model by gradient steps on the non-negative risk with the logistic loss.

    Weights are held back more the fewer good texts there are.  The mean over
    the second half of the turns counts, as stepping back makes single ones jump.
    """
    decay = 1e-3 + 20 / len(good)
    centre, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    centre[0], scale[0] = 0, 1  # the constant
    p, u = (good - centre) / scale, (unlabelled - centre) / scale
    weights = np.zeros(p.shape[1])
    mean, square, total = np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, turns + 1):
        f, g = (p @ weights).clip(-30, 30), (u @ weights).clip(-30, 30)
        bad_risk = np.logaddexp(0, g).mean() - prior * np.logaddexp(0, f).mean()
        up, down = 1 / (1 + np.exp(-f)), 1 / (1 + np.exp(-g))
        bad_slope = u.T @ down / len(u) - prior * (p.T @ up) / len(p)
        slope = prior * (p.T @ (up - 1)) / len(p) + bad_slope if bad_risk >= 0 else -bad_slope
        slope = slope + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
        if turn > turns // 2:
            total += weights
    return QualityModel(centre, scale, total / (turns - turns // 2))


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray, parts: int = 4) -> float:
    """The share of good texts among the unlabelled ones, told without any bad text.

    Whatever score is asked for, unlabelled text reaches it at least as often as
    its good part does.  So the share is at most the ratio of the two rates,
    and nearly that where only good text scores so high.  Each part is scored
    by a model learned from the others, and the ratio is taken where it is least
    after an allowance for chance.
    """
    if min(len(good), len(unlabelled)) < 2 * parts:
        return 0.5
    scores = [[], []]
    for part in range(parts):
        held = [np.arange(len(rows)) % parts == part for rows in (good, unlabelled)]
        model = learn(good[~held[0]], unlabelled[~held[1]], 0.5)
        for found, rows, mine in zip(scores, (good, unlabelled), held):
            found.append(model.scores(rows[mine]))
    of_good, of_all = (np.sort(np.concatenate(x)) for x in scores)
    good_rate = 1 - np.arange(len(of_good)) / len(of_good)
    all_rate = 1 - np.searchsorted(of_all, of_good) / len(of_all)
    chance = sum(np.sqrt(np.log(40) / 2 / len(x)) for x in (of_good, of_all))
    best = np.argmin((all_rate + chance) / good_rate)
    return float(min(1, all_rate[best] / good_rate[best]))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["features"])


def _sampled(docs: DataFrame, ids: DataFrame, sample: int) -> np.ndarray:
    chosen = ids.filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(_feature_rows, "features binary").toPandas()["features"]
    return np.array([np.frombuffer(x, np.float32) for x in sorted(rows, key=zlib.crc32)], dtype=np.float64).reshape(len(rows), 12 + PAIRS)


def fit_quality(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, prior: float | None = None, sample: int = SAMPLE) -> QualityModel | None:
    """Learn from at most ``sample`` texts labelled good and as many others.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1: good).  ``may_learn`` is a condition on doc_id.  ``prior`` is
    the share of good texts among all.  By default it is the share of good
    labels, which is right where labelled rows were picked at random; if only
    good texts are labelled, it is estimated from these and the unlabelled
    ones.  None if no text is labelled good.
    """
    condition = F.lit(True) if may_learn is None else may_learn
    labels = labels.filter(condition & F.col("quality").isNotNull()).select("doc_id", "quality")
    if prior is None:
        prior = labels.agg(F.avg("quality")).first()[0]
    good = _sampled(docs, labels.filter("quality = 1").select("doc_id"), sample)
    unlabelled = _sampled(docs, docs.filter(condition).select("doc_id"), sample)
    if not good.size or not unlabelled.size:
        return None
    if prior == 1:
        prior = estimated_prior(good, unlabelled)
    return learn(good, unlabelled, min(max(prior, 0.01), 0.99))


def quality_column(model: QualityModel | None) -> Column:
    """Chance that the column ``text`` is good; 0.5 without a model.  Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(np.concatenate([model.scores(np.array([features(t) for t in texts.iloc[i : i + 1000]])) for i in range(0, len(texts), 1000)]))

    return score(F.col("text").cast("string"))


def quality_score_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels.

    ``held_out`` marks documents that nothing was learned from.
    """
    docs = read_dataset(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, read_dataset(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
