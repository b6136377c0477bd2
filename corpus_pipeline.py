"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard documents.

Each stage of ``STAGES`` takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Its
rows are written as Parquet and read again as the next stage's documents, so a lost executor
never costs more than one stage, and every stage works on all that its predecessor kept.
All stages but the last keep the columns of the documents.

Run it with ``run(spark, tables_dir)``; ``tables_dir`` holds ``documents``, ``labels`` and
``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.llm import contamination, corpus, mixing, sharding, similar, toxicity
from paceline.sources.storage import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(spark, docs, tables_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return similar.keep_one_of_each_group(spark, docs, tables_dir)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(spark, docs, tables_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sort documents so that every stretch of the stream holds sources at their target weights."""
    return mixing.in_mixed_order(spark, docs, tables_dir)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard and its slot there; slots keep the mixed order."""
    return sharding.shard_rows(spark, docs, tables_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir`` and return the last stage's rows."""
    folder = run_folder(spark, "corpus")
    docs = corpus.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
