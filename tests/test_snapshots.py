"""Snapshot validation, strict loading, history merge, export round trip and publishing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from paceline.sources import tables
from paceline.sources.storage import latest_version, publish, read_published

LINES_SCHEMA = "snapshot string, landed_at timestamp, line_no bigint, line string"
UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    root = str(tmp_path / "out")
    first = publish(spark.range(3).withColumnRenamed("id", "x"), root)
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("x"))
    with pytest.raises(Exception):
        publish(bad, root)
    assert latest_version(spark, root) == first
    assert sorted(r.x for r in read_published(spark, root).collect()) == [0, 1, 2]
