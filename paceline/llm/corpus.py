"""Reading the corpus tables, and the fixed split into training and held-out rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, tables_dir, "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity marks of some documents."""
    return read_table(spark, tables_dir, "labels")


def held_out(key: str, folds: int, fold: int = 2) -> Column:
    """True for rows that no model may learn from: crc32 of the key as text falls in ``fold``.

    A null key counts as empty text, so that the split is defined for every row.
    """
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of every query built and run in this block as soon as it ends.

    For jobs of many steps that each store their result; otherwise all their shuffles stay
    on disk until the driver happens to collect garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
