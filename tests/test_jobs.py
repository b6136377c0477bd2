"""Jobs that publish: what they write reads back to what they return."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from paceline import jobs
from paceline.sources.storage import committed_versions, read_lines, read_published, shared_dir


def newest_run(spark, job: str) -> str:
    runs = sorted(glob.glob(os.path.join(shared_dir(spark).removeprefix("file:"), "paceline", job, "run=*")))
    assert runs, job
    return runs[-1]


def test_snapshot_job_writes_one_folder_per_complete_extract(spark, small_dir):
    lines = jobs.extract_snapshot(spark, small_dir)
    root = newest_run(spark, "extract_snapshot")
    committed = {r.unit: r.version for r in committed_versions(spark, f"{root}/snapshots").collect()}
    written = spark.read.text(f"{root}/snapshots/data").select(F.col("extract_id"), F.col("value").alias("line"))
    got = sorted((r.extract_id, json.dumps(json.loads(r.line), sort_keys=True)) for r in written.collect())
    want = sorted((r.extract_id, json.dumps(json.loads(r.line), sort_keys=True)) for r in lines.collect())
    assert got == want
    assert {r.extract_id for r in lines.select("extract_id").distinct().collect()} <= set(committed)
    published = {(r.extract_id, r.reason, r.id) for r in read_published(spark, f"{root}/rejects").collect()}
    assert published == {(r.extract_id, r.reason, r.id) for r in jobs.extract_rejects(spark, small_dir).collect()}


def test_report_job_publishes_three_charts(spark, small_dir):
    points = jobs.progress_report(spark, small_dir)
    root = newest_run(spark, "progress_report")
    assert {r.unit for r in committed_versions(spark, root).collect()} == {"run", "ride_speed", "ride_power"}
    assert {r.chart for r in points.select("chart").distinct().collect()} <= {"run", "ride_speed", "ride_power"}


def test_second_output_to_a_folder_replaces_the_first(spark, small_dir, tmp_path):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    for _ in range(2):
        lines = jobs.activities_export(spark, small_dir, str(tmp_path / "export"))
        snapshot = jobs.extract_snapshot(spark, small_dir, str(tmp_path / "extract"))
    assert rows(read_lines(spark, str(tmp_path / "export"), "athlete_id")) == rows(lines.select(F.col("athlete_id").cast("string"), "line"))
    assert rows(read_lines(spark, str(tmp_path / "extract" / "snapshots"), "extract_id", own_units=True)) == rows(snapshot.select("extract_id", "line"))


def test_stream_job_resumes_in_its_folder(spark, small_dir, tmp_path):
    first = jobs.daily_runs_stream(spark, small_dir, str(tmp_path)).agg(F.count("*"), F.sum("distance")).first()
    assert jobs.daily_runs_stream(spark, small_dir, str(tmp_path)).agg(F.count("*"), F.sum("distance")).first() == first
