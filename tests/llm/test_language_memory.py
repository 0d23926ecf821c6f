"""Learning many languages must not take memory for all of them at once."""

from __future__ import annotations

import random
import tracemalloc

from headcount.llm.language_id import fit_languages


def test_memory_does_not_grow_with_the_languages(spark):
    chance = random.Random(11)
    docs = []
    for language in range(40):  # made-up languages, each with letters of its own
        letters = "".join(chr(0x4E00 + 20 * language + i) for i in range(20))
        docs += [(len(docs) + i, "".join(chance.choices(letters, k=60)), f"l{language}") for i in range(50)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    tracemalloc.start()
    model = fit_languages(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(model.languages)) == 40
    assert peak < 50e6  # the counts of all texts take 131 MB
