"""From raw documents to the shards of a training run.

Each stage takes the documents that the one before it kept and the folder of
tables, and all but the last return documents with the same columns. ``run``
writes every stage's result to shared storage and reads it back, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from panel_analytics.llm.tables import read_corpus, stored, without


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity classifier rejects."""
    return toxicity.keep_clean(docs, toxicity.train(docs, read_corpus(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest doc_id if any has one."""
    return near_duplicates.keep_one_copy(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    return without(
        docs, decontamination.find_benchmark_passages(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more, and shuffles them."""
    return mixing.mix_sources(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents over shards of equal row counts, copies together, each in random order."""
    return sharding.deal_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the last one's result."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
