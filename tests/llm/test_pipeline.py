"""The whole way from documents to shards, on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from headcount.session import work_folder


def _folder(spark, docs, items):
    folder = work_folder(spark, "pipeline-input")
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard string"
    spark.createDataFrame(docs, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_from_documents_to_shards(spark):
    chance = random.Random(3)
    words = ["".join(chance.choices("aeioulnrst", k=5)) for _ in range(400)]
    text = lambda: " ".join(chance.choices(words, k=60))
    question = "How many red apples are left in the basket when the tall gardener takes away half of them"
    plain = [text() for _ in range(60)]
    texts = plain + [plain[0], plain[0] + " end", f"{plain[1]} {question} {text()}", None, "", "12345 !!"]
    docs = [(i, t, "xx", f"s{i % 2}" if i % 7 else None, 0, "clash") for i, t in enumerate(texts)] + [(5, plain[5], "xx", "s1", 0, "clash"), (None, text(), None, None, None, None)]
    folder = _folder(spark, docs, [(1, question), (1, question), (2, None), (None, "")])
    dealt = []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = corpus_pipeline.run(spark, folder).collect()
        dealt.append(sorted((r.doc_id or -1, r.shard, r.slot) for r in rows))
    assert dealt[0] == dealt[1]  # whatever the number of partitions
    kept = {r.doc_id for r in rows}
    assert not kept & {60, 61, 62, 63, 64, 65} and len(kept) > 30
    assert {r.text for r in rows} <= set(t for _, t, *_ in docs) and len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_nothing_stays_nothing(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).collect() == []
