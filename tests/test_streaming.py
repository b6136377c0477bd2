"""Streaming jobs: stop, land more data, restart, and compare with the batch jobs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from paceline import jobs
from paceline.plans import reference_sql, series
from paceline.sources import tables
from paceline.streaming import daily_stream

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def split_copy(df, folder, parts):
    """Write ``df`` as ``parts`` separate file groups, returning the paths to land one by one."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = f"{folder}/part{p}"
        tagged.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def land(spark, source_paths, target):
    """Move staged files into the watched folder by rewriting them there (an append)."""
    for path in source_paths:
        spark.read.parquet(path).write.mode("append").parquet(target)


def test_daily_stream_restarts_and_counts_each_row_once(spark, small_dir, tmp_path):
    acts = tables.activities(spark, small_dir)
    staged = split_copy(acts, str(tmp_path / "staged"), 3)
    watched, out, ck = str(tmp_path / "watched"), str(tmp_path / "out"), str(tmp_path / "ck")
    start, end = "2022-07-01", "2024-12-31"

    land(spark, staged[:1], watched)
    q = daily_stream.start_daily_stream(daily_stream.activity_stream(spark, watched), "runs", out, ck, start, end)
    q.awaitTermination()
    daily_stream.compact_changes(spark, out)
    land(spark, staged[1:], watched)
    # A restart from the same checkpoint picks up only the newly landed files.
    q = daily_stream.start_daily_stream(daily_stream.activity_stream(spark, watched), "runs", out, ck, start, end)
    q.awaitTermination()

    got = daily_stream.current_series(spark, "runs", out, start, end)
    want = series.daily_runs_by_athlete(acts, start, end)
    cols = got.columns
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_stream_jobs_read_tables_stored_as_folders(spark, tiny_dir, scratch):
    for name in ("activities", "extract_runs", "list_pages", "activity_details"):
        tables.read_table(spark, tiny_dir, name).repartition(3).write.parquet(tables.table_path(scratch, name))
    pairs = [(jobs.daily_runs_stream, jobs.daily_runs_by_athlete), (jobs.daily_rides_stream, jobs.daily_rides_by_athlete)]
    for stream, batch in pairs:
        cols = ["athlete_id", "start_date", "moving_time", "distance"]
        assert_same_rows(rows_of_spark(stream(spark, scratch), cols), rows_of_spark(batch(spark, scratch), cols))
    cols = ["extract_id", "page", "pos", "id", "line"]
    got = rows_of_spark(jobs.extract_snapshot_stream(spark, scratch), cols)
    assert got and got == rows_of_spark(jobs.extract_snapshot(spark, scratch), cols)


def test_days_after_the_start_of_the_stream_count(spark, tiny_dir, scratch):
    acts = tables.activities(spark, tiny_dir)
    acts.write.parquet(f"{scratch}/in")
    query = daily_stream.start_daily_stream(daily_stream.activity_stream(spark, f"{scratch}/in"), "runs", f"{scratch}/out", f"{scratch}/ck", "2023-01-01")
    query.awaitTermination()
    for end in ("2023-06-01", "2024-12-31"):
        cols = ["athlete_id", "start_date", "moving_time", "distance"]
        got = rows_of_spark(daily_stream.current_series(spark, "runs", f"{scratch}/out", "2023-01-01", end), cols)
        assert_same_rows(got, rows_of_spark(series.daily_runs_by_athlete(acts, "2023-01-01", end), cols))


def test_snapshot_stream_job_matches_reference_sql(spark, small_dir):
    cols = ["extract_id", "page", "pos", "id", "line"]
    got = rows_of_spark(jobs.extract_snapshot_stream(spark, small_dir), cols)
    want = rows_of_duck(duck(small_dir, ["extract_runs", "list_pages", "activity_details"]),
                        reference_sql.load("extract_snapshot_stream"), cols)
    assert got and got == want
