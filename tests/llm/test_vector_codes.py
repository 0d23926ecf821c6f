"""Vector codes against plain k-means in whole numbers, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from headcount.llm.vector_codes import codebook_digest, encode, learn_codebooks, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"
PARTS, ENTRIES, ROUNDS = 4, 5, 3


def _plain(rows):
    """Codebooks, codes and errors by comparing every part with every entry."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([v for _, v in kept])
    size = vectors.shape[1] // PARTS
    parts = [vectors[:, i * size : (i + 1) * size] for i in range(PARTS)]
    books = [p[:ENTRIES].copy() for p in parts]
    for last in [False] * ROUNDS + [True]:
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        codes = [d.argmin(axis=1) for d in distances]
        if not last:
            for p, b, c in zip(parts, books, codes):
                for k in set(c.tolist()):
                    b[k] = [int(s) // int((c == k).sum()) for s in p[c == k].sum(axis=0)]
    errors = sum(d.min(axis=1) for d in distances)
    return np.array(books), [(i, bytes(c[n] for c in codes), int(errors[n])) for n, (i, _) in enumerate(kept)]


def _rows(width=12):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(0, 0.2, width)]) for i in rng.permutation(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(300)]  # one vector that is very common
    rows += [(2000, None), (2001, [None] * width), (2002, [float("nan")] * width), (2003, [math.inf] + [0.0] * (width - 1))]
    return [(i, v, i % 3, "clash", "clash") for i, v in rows]


@pytest.mark.parametrize("partitions", [1, 7])
def test_codes_match_plain_k_means(spark, partitions):
    rows = _rows()
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    books = learn_codebooks(vectors, "vec_id", "embedding", PARTS, ENTRIES, ROUNDS)
    expected_books, expected = _plain(rows)
    assert np.array_equal(books, expected_books)
    found = encode(vectors, "vec_id", "embedding", books).collect()
    assert sorted((r.key, bytes(r.code), r.error) for r in found) == sorted(expected)


def test_nearest_takes_the_lower_of_equal_entries():
    rng = np.random.default_rng(4)
    for width in (1, 3, 8, 20):
        parts, entries = rng.integers(-3, 4, (500, width)), rng.integers(-3, 4, (9, width))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = nearest(parts, entries)
        assert np.array_equal(entry, distances.argmin(axis=1)) and np.array_equal(distance, distances.min(axis=1))


def test_few_short_huge_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0, "", ""), (1, [1.0], 0, "", ""), (None, [3e38, 0.0, 0.0], None, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = learn_codebooks(vectors, "vec_id", "embedding")
    assert books.shape == (8, 3, 1)
    assert {(r.key, r.error) for r in encode(vectors, "vec_id", "embedding", books).collect()} == {(1, 0), (None, 0)}
    nothing = vectors.filter("vec_id = 2")
    empty = learn_codebooks(nothing, "vec_id", "embedding")
    assert encode(nothing, "vec_id", "embedding", empty).collect() == [] and len(codebook_digest(empty)) == 64
