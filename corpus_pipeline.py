"""From raw documents to shuffled training shards.

Each stage takes the documents that the one before it left, so the order
matters: texts in no known language go first, then near copies, then texts that
hold benchmark questions.  What is left is mixed to target source weights and
dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headcount.llm.decontamination import drop_contaminated
from headcount.llm.jaccard_join import drop_near_duplicates
from headcount.llm.language_id import keep_known_languages
from headcount.llm.sharding import shard_files
from headcount.llm.source_mixing import mix_sources, source_rates
from headcount.session import stage
from headcount.sources.folder import read_dataset

SHARDS = 24


def language_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_known_languages(docs)


def near_copies_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_dataset(spark, folder, "benchmark"))


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs, source_rates(docs)).drop("copy")


def sharding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_files(docs, SHARDS)


STAGES = [
    ("language identification", language_stage),
    ("near copies", near_copies_stage),
    ("benchmark questions", benchmark_stage),
    ("source mixing", mixing_stage),
    ("sharding", sharding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; every result is written before the next stage reads it."""
    docs = read_dataset(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
