"""What changed upstream: edits between landed versions, vanished activities, and the charts to renew."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import strict_json
from paceline.operators.paging import COMPLETE, flatten_summaries, used_pages
from paceline.operators.validate import check_lines
from paceline.plans import charts, extract, snapshots
from paceline.plans.activity_reports import activities_in_window
from paceline.plans.series import ATHLETE, with_athlete_id
from paceline.sources.storage import committed_versions, is_published, materialize, publish, read_published

CHANGES = "array<struct<path:string,change:string,old_value:string,new_value:string>>"
_ABSENT = object()


def _as_json(value) -> str | None:
    """A value as JSON text, numbers with all their digits; None if there is no value."""
    if value is _ABSENT:
        return None
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value, ensure_ascii=False)


def json_changes(old: str, new: str) -> list[tuple]:
    """Differences of two JSON documents: path (JSON Pointer), change, old and new value.

    Objects are compared key by key and arrays position by position, to any depth; numbers
    by value, ``true`` and 1 apart.
    """
    found, open_pairs = [], [("", *(json.loads(text, parse_float=Decimal) for text in (old, new)))]
    while open_pairs:
        path, a, b = open_pairs.pop()
        if isinstance(a, dict) and isinstance(b, dict):
            keys = [(k.replace("~", "~0").replace("/", "~1"), k) for k in a | b]
            open_pairs += [(f"{path}/{name}", a.get(k, _ABSENT), b.get(k, _ABSENT)) for name, k in keys]
        elif isinstance(a, list) and isinstance(b, list):
            at = lambda values, k: values[k] if k < len(values) else _ABSENT
            open_pairs += [(f"{path}/{k}", at(a, k), at(b, k)) for k in range(max(len(a), len(b)))]
        elif a is _ABSENT or b is _ABSENT or a != b or isinstance(a, bool) != isinstance(b, bool):
            change = "added" if a is _ABSENT else "removed" if b is _ABSENT else "changed"
            found.append((path, change, _as_json(a), _as_json(b)))
    return found


def snapshot_changes(snapshot_lines: DataFrame) -> DataFrame:
    """Field by field, how each landed version of an activity differs from the one before it.

    Versions are lines that hold a JSON object with a whole-number ``id``, valid by the
    schema or not, in the order of landing time, path and line.
    """
    key = F.when(strict_json("line", "map<string,string>").isNotNull(), F.from_json("line", "struct<id:variant>")["id"])
    known = snapshot_lines.withColumn("_id", key).where("schema_of_variant(_id) = 'BIGINT'").withColumn("id", F.expr("variant_get(_id, '$', 'bigint')"))
    earlier = F.lag("line").over(Window.partitionBy("id").orderBy("landed_at", "snapshot", "line_no"))
    pairs = known.select("id", "snapshot", "line_no", "line", earlier.alias("earlier")).where("earlier <> line")
    changes = F.udf(json_changes, CHANGES, useArrow=True)
    return pairs.select("id", "snapshot", "line_no", F.explode(changes("earlier", "line")).alias("c")).select("id", "snapshot", "line_no", "c.*")


def activities_gone_upstream(activities: DataFrame, extract_runs: DataFrame, list_pages: DataFrame) -> DataFrame:
    """Stored activities that the latest complete extract covering them does not list.

    ``activities`` should already hold what these extracts brought.  Each id is judged by
    one extract: that with the greatest ``now_s``, then ``extract_id``, among those whose
    window holds any of its rows.
    """
    status = materialize(extract.extract_status(extract_runs, list_pages), "extract_status")
    complete = extract.distinct_runs(extract_runs).join(status.where(F.col("status") == COMPLETE).select("extract_id"), "extract_id", "left_semi")
    covered = activities_in_window(complete, activities).select("extract_id", "id").join(complete.select("extract_id", ATHLETE, "now_s"), "extract_id")
    judged = covered.groupBy("id").agg(F.max(F.struct("now_s", "extract_id", ATHLETE)).alias("by")).select("id", "by.athlete_id", "by.extract_id")
    listed = flatten_summaries(used_pages(status, list_pages)).select("extract_id", "id")
    rows = activities.groupBy("id").agg(F.count("*").alias("stored_rows"))
    return judged.join(listed, ["extract_id", "id"], "left_anti").join(rows, "id").select("id", ATHLETE, "extract_id", "stored_rows")


def publish_charts_by_athlete(points: DataFrame, athletes: DataFrame, root: str) -> str:
    """Publish chart points as the new version of these athletes' charts and of nobody else's.

    An athlete without points has no charts afterwards.
    """
    ordered = points.repartitionByRange("chart", ATHLETE).sortWithinPartitions("chart", ATHLETE, "start_date")
    return publish(ordered, root, partition_by="chart", units=athletes.select(F.col(ATHLETE).alias("unit")))


def charts_of_all_athletes(points: DataFrame, root: str) -> DataFrame:
    """Every athlete's published points, each in that athlete's newest version; ``points`` gives the columns."""
    spark = points.sparkSession
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*points.dtypes, ("version", "string")])
    newest = committed_versions(spark, root).select(F.col("unit").cast("bigint").alias(ATHLETE), "version")
    return spark.read.schema(schema).parquet(f"{root}/data").join(newest, [ATHLETE, "version"], "left_semi").select(*points.columns)


def changed_charts(activities: DataFrame, snapshot_lines: DataFrame, root: str, run_start=None, ride_start=None, end=None) -> DataFrame:
    """Merge landed snapshots and renew the published charts of the athletes they touch; return those charts.

    Touched are all athletes with an activity found in the snapshots, before or after the
    merge.  ``<root>/activities`` holds the merged table and ``<root>/charts`` the charts.
    The first run publishes everybody's charts as they were before the merge; later runs go
    on from what the last one left.
    """
    spark = activities.sparkSession
    if is_published(spark, f"{root}/activities"):
        activities = read_published(spark, f"{root}/activities")
    draw = lambda rows: charts.progress_points(rows, run_start, ride_start, end, by_athlete=True)
    people = lambda rows: with_athlete_id(rows).select(ATHLETE).where(F.col(ATHLETE).isNotNull()).distinct()
    if not is_published(spark, f"{root}/charts"):
        publish_charts_by_athlete(draw(activities), people(activities), f"{root}/charts")
    checked = materialize(check_lines(snapshot_lines), "landed_documents")
    found = snapshots.documents_of(checked).select(F.from_json("line", "struct<id:bigint>")["id"].alias("id")).where("id is not null").distinct()
    before = people(activities.join(found, "id", "left_semi"))
    publish(snapshots.merge_documents(activities, checked, ["landed_at", "snapshot", "line_no"]), f"{root}/activities")
    merged = read_published(spark, f"{root}/activities")
    touched = materialize(before.union(people(merged.join(found, "id", "left_semi"))).distinct(), "touched_athletes")
    points = draw(with_athlete_id(merged).join(touched, ATHLETE, "left_semi").drop(ATHLETE))
    version = publish_charts_by_athlete(points, touched, f"{root}/charts")
    return spark.read.schema(points.schema).parquet(f"{root}/charts/data/version={version}").select(*points.columns)
