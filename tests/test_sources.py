"""NDJSON files, strict loads that keep the old table, lookback windows, display names."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paceline.operators.window import lookback_filter
from paceline.sources import storage


def test_window_edges(spark):
    secs = [1704067200, 1704067201, 1704326399, 1704326400]
    df = spark.createDataFrame([(s,) for s in secs], "s long").select("s", F.timestamp_seconds("s").alias("start_date"))
    kept = sorted(r.s for r in lookback_filter(df, 1704326400, 0, 259200).collect())
    assert kept == [1704067201, 1704326399]
    wall = [(s, dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None)) for s in secs]
    ntz = spark.createDataFrame(wall, "s long, start_date timestamp_ntz")
    assert sorted(r.s for r in lookback_filter(ntz, 1704326400, 0, 259200).collect()) == [1704067201, 1704326399]


def test_folders_are_listed_once_in_few_tasks(spark, scratch):
    context = spark.sparkContext
    most = 4 * context.defaultParallelism
    names = [f"{k:04}" for k in range(most + 33)]
    spark.createDataFrame([(n, f"line {n}") for n in names], "extract_id string, line string").coalesce(1).write.partitionBy("extract_id").text(f"{scratch}/many")
    context.setJobGroup("listing", "lists folders")
    try:
        rows = storage.text_rows(spark, f"{scratch}/many", "extract_id")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert sorted(map(tuple, rows.collect())) == [(f"line {n}", n) for n in names]
