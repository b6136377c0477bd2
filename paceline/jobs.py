"""Runnable jobs: each reads the stored tables under one folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame.  Jobs whose purpose includes
writing (publishing the report, snapshots, exports, quarantines, merged tables or
streaming state) write under a fresh run folder inside the cluster's shared work
folder (``spark.checkpoint.dir``) and return what a reader of those outputs sees.

Date parameters use the defaults of the underlying plans: run series start on
2022-07-01, ride series on 2022-03-01, and all series end on today's UTC date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.plans import activity_reports, changes, charts, extract, phases, recordings, refresh, request_windows, series, snapshots, training
from paceline.sources import tables
from paceline.sources.storage import materialize, publish, read_published, run_folder
from paceline.streaming import daily_stream, extract_stream


def daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily running series of all activities (2022-07-01 to today, UTC days)."""
    return series.daily_runs(tables.activities(spark, tables_dir))


def daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily cycling series of all activities (2022-03-01 to today, UTC days)."""
    return series.daily_rides(tables.activities(spark, tables_dir))


def daily_runs_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily running series of every athlete with any activity, one row per athlete and date."""
    return series.daily_runs_by_athlete(tables.activities(spark, tables_dir))


def daily_rides_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cycling series of every athlete with any activity, one row per athlete and date."""
    return series.daily_rides_by_athlete(tables.activities(spark, tables_dir))


def daily_runs_for_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-athlete running series of the most active athlete."""
    acts = tables.activities(spark, tables_dir)
    return series.daily_runs_for_athlete(acts, series.most_active_athlete(acts))


def daily_rides_for_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-athlete cycling series of the most active athlete."""
    acts = tables.activities(spark, tables_dir)
    return series.daily_rides_for_athlete(acts, series.most_active_athlete(acts))


def run_pace_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running chart points: pace per day, sized by distance, coloured by heart rate."""
    return charts.run_pace_points(tables.activities(spark, tables_dir))


def ride_speed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycling chart points: speed per day, sized by distance, coloured by elevation gain."""
    return charts.ride_speed_points(tables.activities(spark, tables_dir))


def ride_power_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycling chart points: rounded mean power per day, sized by distance, coloured by elevation gain."""
    return charts.ride_power_points(tables.activities(spark, tables_dir))


def run_pace_points_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running chart points of every athlete, scaled per athlete."""
    return charts.run_pace_points_by_athlete(tables.activities(spark, tables_dir))


def ride_speed_points_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycling speed chart points of every athlete, scaled per athlete."""
    return charts.ride_speed_points_by_athlete(tables.activities(spark, tables_dir))


def ride_power_points_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycling power chart points of every athlete, scaled per athlete."""
    return charts.ride_power_points_by_athlete(tables.activities(spark, tables_dir))


def chart_legend_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and colour extents and plotted-point counts per athlete and chart."""
    return charts.chart_legend_ranges(tables.activities(spark, tables_dir))


def progress_trend_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend per athlete of daily run pace, ride speed and ride power."""
    return charts.progress_trend_by_athlete(tables.activities(spark, tables_dir))


def progress_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compute the three charts and publish them as outputs ``run``, ``ride_speed``, ``ride_power``."""
    root = output or run_folder(spark, "progress_report")
    return charts.published_points(charts.progress_points(tables.activities(spark, tables_dir)), root)


def progress_report_by_athlete(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The report for every athlete at once, published per chart."""
    root = output or run_folder(spark, "progress_report_by_athlete")
    points = charts.progress_points(tables.activities(spark, tables_dir), by_athlete=True)
    return charts.published_points(points, root)


def activity_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity ids stored more than once, with row and distinct-version counts."""
    return activity_reports.activity_duplicates_report(tables.activities(spark, tables_dir))


def approx_daily_active_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active athletes per UTC day."""
    return activity_reports.approx_daily_active_athletes(tables.activities(spark, tables_dir))


def approx_run_pace_quantiles_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile run pace per athlete."""
    return activity_reports.approx_run_pace_quantiles_by_athlete(tables.activities(spark, tables_dir))


def overlapping_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one athlete's activities recorded at the same time, with the seconds they share."""
    return recordings.overlapping_recordings(tables.activities(spark, tables_dir))


def safe_extract_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The widest lookback window of each athlete that keeps every extract within the request limit."""
    return request_windows.safe_extract_windows(tables.activities(spark, tables_dir))


def training_load_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load, fitness, fatigue and form of every athlete."""
    return training.training_load_by_athlete(tables.activities(spark, tables_dir))


def best_effort_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every athlete's personal records over each standard distance."""
    return training.best_effort_records(tables.activities(spark, tables_dir))


def activities_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored activities of each extract run's athlete strictly inside its lookback window."""
    return activity_reports.activities_in_window(
        tables.extract_runs(spark, tables_dir), tables.activities(spark, tables_dir)
    )


def extract_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract run: listing status, pages landed and used, ids listed."""
    return extract.extract_completeness(tables.extract_runs(spark, tables_dir), tables.list_pages(spark, tables_dir))


def listed_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per summary on the used pages of complete extracts."""
    return extract.listed_summaries(tables.extract_runs(spark, tables_dir), tables.list_pages(spark, tables_dir))


def detail_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed occurrence paired with its landed detail body."""
    return extract.detail_lookup(
        tables.extract_runs(spark, tables_dir),
        tables.list_pages(spark, tables_dir),
        tables.activity_details(spark, tables_dir),
    )


def extract_snapshot(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one NDJSON snapshot per complete extract and the rejects; return the lines."""
    root = output or run_folder(spark, "extract_snapshot")
    lines, _ = refresh.write_extracts(
        tables.extract_runs(spark, tables_dir), tables.list_pages(spark, tables_dir), tables.activity_details(spark, tables_dir), root
    )
    return lines


def extract_to_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One scheduled run: landed responses become snapshots, are merged into the activities, and renew all charts.

    With a lasting ``output`` folder, each run goes on from the activities table that the
    last one left there.
    """
    return refresh.extract_to_report(
        tables.activities(spark, tables_dir),
        tables.extract_runs(spark, tables_dir),
        tables.list_pages(spark, tables_dir),
        tables.activity_details(spark, tables_dir),
        output or run_folder(spark, "extract_to_report"),
    )


def activities_gone_upstream(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the landed extracts, then find stored activities that they no longer list."""
    root = output or run_folder(spark, "activities_gone_upstream")
    runs, pages = tables.extract_runs(spark, tables_dir), tables.list_pages(spark, tables_dir)
    merged = refresh.load_extracts(tables.activities(spark, tables_dir), runs, pages, tables.activity_details(spark, tables_dir), root)
    return changes.activities_gone_upstream(merged, runs, pages)


def changed_charts(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge landed snapshots and republish the charts of just the athletes they touch."""
    root = output or run_folder(spark, "changed_charts")
    return changes.changed_charts(tables.activities(spark, tables_dir), tables.snapshot_lines(spark, tables_dir), root)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-by-field differences between successive landed versions of each activity."""
    return changes.snapshot_changes(tables.snapshot_lines(spark, tables_dir))


def pace_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady pace in every athlete's running history."""
    return phases.pace_phases(tables.activities(spark, tables_dir))


def extract_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete or error-page extracts, and listed ids without a usable detail."""
    return extract.extract_rejects(
        tables.extract_runs(spark, tables_dir),
        tables.list_pages(spark, tables_dir),
        tables.activity_details(spark, tables_dir),
    )


def extract_request_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests each complete extract costs, against the rate limits."""
    return extract.extract_request_budget(tables.extract_runs(spark, tables_dir), tables.list_pages(spark, tables_dir))


def extract_window_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable documents the strict lookback window leaves out, and on which side."""
    return extract.extract_window_drops(
        tables.extract_runs(spark, tables_dir),
        tables.list_pages(spark, tables_dir),
        tables.activity_details(spark, tables_dir),
    )


def snapshot_validation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write failing lines to a quarantine and return them with their reasons."""
    lines = tables.snapshot_lines(spark, tables_dir)
    root = output or run_folder(spark, "snapshot_quarantine")
    snapshots.write_quarantine(lines, root)
    return read_published(spark, root).select("snapshot", "line_no", "reason", "detail")


def snapshot_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending fields per problem across landed snapshot lines, with line and file counts."""
    return snapshots.snapshot_schema_drift(tables.snapshot_lines(spark, tables_dir))


def snapshot_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed snapshot file: size, failing lines, strict-load verdict and newest flag."""
    return snapshots.snapshot_file_status(tables.snapshot_lines(spark, tables_dir))


def activities_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Export the activities table as NDJSON, one folder per athlete; return the lines."""
    lines = materialize(snapshots.export_lines(tables.activities(spark, tables_dir)), "export_lines")
    snapshots.write_export(lines, output or run_folder(spark, "activities_export"))
    return lines


def activities_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activities history with each id found in valid snapshot documents replaced by its newest version."""
    return snapshots.activities_history_merge(
        tables.activities(spark, tables_dir), tables.snapshot_lines(spark, tables_dir)
    )


def load_latest_snapshots(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load each athlete's newest snapshot file, whole or not at all, as the typed table's new version.

    Failing lines of refused files are published beside it as ``refused``.
    """
    checked = snapshots.newest_checked(tables.snapshot_lines(spark, tables_dir))
    root = output or run_folder(spark, "load_latest_snapshots")
    publish(snapshots.failing_lines(checked, "snapshot", "line_no"), f"{root}/refused")
    publish(snapshots.whole_files(checked), f"{root}/activities")
    return read_published(spark, f"{root}/activities")


def _merged_history(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    merged = snapshots.activities_history_merge(
        tables.activities(spark, tables_dir), tables.snapshot_lines(spark, tables_dir)
    )
    publish(merged, f"{root}/activities")
    return read_published(spark, f"{root}/activities")


def daily_runs_after_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge landed snapshots into the history, write it, then write the refreshed run series."""
    root = output or run_folder(spark, "daily_runs_after_merge")
    refreshed = series.daily_runs_by_athlete(_merged_history(spark, tables_dir, root))
    publish(refreshed, f"{root}/daily_runs")
    return read_published(spark, f"{root}/daily_runs")


def daily_rides_after_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge landed snapshots into the history, write it, then write the refreshed ride series."""
    root = output or run_folder(spark, "daily_rides_after_merge")
    refreshed = series.daily_rides_by_athlete(_merged_history(spark, tables_dir, root))
    publish(refreshed, f"{root}/daily_rides")
    return read_published(spark, f"{root}/daily_rides")


def _daily_stream(spark: SparkSession, tables_dir: str, kind: str, output: str | None) -> DataFrame:
    root = output or run_folder(spark, f"daily_{kind}_stream")
    stream = daily_stream.activity_stream(spark, tables.stream_path(tables_dir, tables.ACTIVITIES))
    query = daily_stream.start_daily_stream(stream, kind, f"{root}/series", f"{root}/checkpoint")
    query.awaitTermination()
    return daily_stream.current_series(spark, kind, f"{root}/series")


def daily_runs_stream(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Consume the activities as a stream and return every athlete's current run series."""
    return _daily_stream(spark, tables_dir, "runs", output)


def daily_rides_stream(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Consume the activities as a stream and return every athlete's current ride series."""
    return _daily_stream(spark, tables_dir, "rides", output)


def extract_snapshot_stream(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Consume landed pages and details as streams and return every snapshot line emitted."""
    root = output or run_folder(spark, "extract_snapshot_stream")
    responses = extract_stream.response_streams(
        spark, tables.stream_path(tables_dir, tables.LIST_PAGES), tables.stream_path(tables_dir, tables.ACTIVITY_DETAILS)
    )
    query = extract_stream.start_snapshot_stream(
        responses, tables.extract_runs(spark, tables_dir), f"{root}/snapshots", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return extract_stream.emitted_lines(spark, f"{root}/snapshots")
