"""The whole corpus run on small tables: what goes, what stays, and how it is dealt to shards."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paceline.llm import similar, toxicity


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables with repeated texts, an edited copy, blanks and a leaked benchmark item."""
    given = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{given}/documents.parquet")
    ids = F.col("doc_id")
    copies = docs.where("doc_id < 10").withColumn("doc_id", ids + 1_000_000)
    edited = docs.where("doc_id < 10").withColumn("doc_id", ids + 2_000_000).withColumn("text", F.concat("text", F.lit(" edited")))
    blank = docs.where("doc_id < 3").withColumn("doc_id", ids + 3_000_000).withColumn("text", F.when(ids % 2 == 0, ""))
    docs.unionByName(copies).unionByName(edited).unionByName(blank).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables).toPandas()
    assert not out.doc_id.duplicated().any()
    assert set(out.doc_id) <= {r.doc_id for r in docs.select("doc_id").collect()}
    kept = docs.where(F.col("doc_id").isin(out.doc_id.tolist()))
    groups = similar.similar_groups(kept)
    assert groups.where("doc_id <> component_id").count() == 0
    assert {3_000_000, 3_000_001, 3_000_002} <= set(out.doc_id)
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    assert toxicity.score(kept, model).where(F.col("score") >= toxicity.THRESHOLD).count() == 0
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_empty_tables_give_no_rows(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
