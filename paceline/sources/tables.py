"""Reading the stored tables.

Tables are Parquet datasets named after the table under one base folder, for example
``<base>/activities.parquet``.  Reads are lazy: Catalyst prunes columns and pushes the
filters each job adds down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIVITIES = "activities"
EXTRACT_RUNS = "extract_runs"
LIST_PAGES = "list_pages"
ACTIVITY_DETAILS = "activity_details"
SNAPSHOT_LINES = "snapshot_lines"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Path from which a stream reads table ``name``, stored as one file or as a folder of files.

    File streams list a single file only through a pattern, so the last letter is one.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def activities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed activities table."""
    return read_table(spark, base_dir, ACTIVITIES)


def extract_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per scheduled extract run: athlete, clock and lookback window."""
    return read_table(spark, base_dir, EXTRACT_RUNS)


def list_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses of the activity-list endpoint, one row per page."""
    return read_table(spark, base_dir, LIST_PAGES)


def activity_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed responses of the activity-detail endpoint, one row per requested id."""
    return read_table(spark, base_dir, ACTIVITY_DETAILS)


def snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed NDJSON snapshot files, one row per line."""
    return read_table(spark, base_dir, SNAPSHOT_LINES)
