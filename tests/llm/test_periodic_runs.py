"""Periodic runs against a search that tries every period at every place, on made-up texts."""

from __future__ import annotations

import random

from headcount.llm.periodic_runs import periodic_runs, run_report, runs_of
from headcount.llm.words import PIECE, pieces, word_hashes


def _every_run(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[x] == words[x + p] for x in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts():
    chance = random.Random(11)
    texts = []
    for _ in range(250):
        kinds = chance.choice([1, 2, 3, 8, 60])
        words = [f"w{chance.randrange(kinds)}" for _ in range(chance.randrange(200))]
        for _ in range(chance.randrange(3)):
            at, period = chance.randrange(len(words) + 1), chance.randrange(1, 60)
            passage = (words[at:] + ["x", "y", "x"])[:period]
            words[at:at] = [passage[i % len(passage)] for i in range(chance.randrange(3 * period, 7 * period))]
        texts.append(words)
    return texts


def test_every_run_is_found(spark):
    texts = _texts()
    expected = [_every_run(words) for words in texts]
    assert sum(map(len, expected)) > 100
    assert runs_of([word_hashes(" ".join(words).encode()) for words in texts]) == expected  # searched together
    docs = spark.createDataFrame([(i, " \n\t"[i % 3].join(words), "clash") for i, words in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for row in periodic_runs(docs).collect():
        assert [tuple(r) for r in row.runs] == expected[row.doc_id]
        dropped = {x for start, length, period in expected[row.doc_id] for x in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(texts[row.doc_id]) if i not in dropped)


def test_long_texts_and_long_periods(spark):
    chance = random.Random(2)
    passage = [f"p{chance.randrange(10**6)}" for _ in range(40_000)]
    text = " ".join(["start"] + passage * 5 + ["end"])
    assert len(text) > PIECE and b"".join(pieces(text.encode())) == text.encode()
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 200_000, 40_000)] and row.collapsed == " ".join(["start"] + passage + ["end"])


def test_report_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b a b a b a b c c c c c c c c"), (4, "a b a b a b a b c c c c c c c c"), (None, "é é é é é é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect())
    assert found == [(0, 1, 0, 6, 1, 6000), (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None)] + [(4, 2, 0, 8, 2, 4000)] * 2
    assert run_report(docs.filter("doc_id = 9")).collect() == []
