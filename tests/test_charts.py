"""Chart points, the published report, legend ranges and trends."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.functions.columns import pace_label

from test_series import GOLDEN, GOLDEN_SCHEMA


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    return df.withColumn("athlete", F.lit('{"id": 7, "resource_state": 1}'))


def points_of(df):
    return {(r.chart, r.start_date): r for r in df.collect()}


def test_pace_labels(spark):
    got = spark.createDataFrame([(4.1,), (61.5,), (6.0,), (59.99999999,), (60.0,)], "m double").select(pace_label("m").alias("l"))
    assert [r.l for r in got.collect()] == ["04:06", "01:30", "06:00", "59:59", "00:00"]
