"""Keep every athlete's daily series current while activities keep arriving.

Activities are read as a stream.  A stateful aggregation keyed by (athlete, day)
keeps each day's running totals; late uploads simply update their day's totals, and
there is no watermark to drop them, because the state is bounded by athletes times
days.  No day is too late for it: without an end date, the series simply goes on past
midnight, and readers choose where it ends.  Rows before the start (or of other types) still register their athlete, under a NULL day, so that every athlete with any
activity gets a full spine.

Each micro-batch's updated totals are appended to a changelog folder named after the
batch id and overwritten if the batch is replayed, so together with the query's
checkpoint every row counts exactly once across stops and restarts.  The current
series is the newest changelog row of each (athlete, day), expanded onto the spine;
``compact_changes`` folds the changelog into a published base now and then, so reads
stay proportional to the state rather than to the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.columns import as_date, is_ntz, utc_date
from paceline.operators.daily import DAY, partial_aggregates, spread_over_spine
from paceline.plans.series import (
    ATHLETE,
    RIDE_COLUMNS,
    RIDE_MEASURES,
    RIDE_START,
    RIDE_TYPES,
    RUN_COLUMNS,
    RUN_MEASURES,
    RUN_START,
    RUN_TYPES,
    ride_metrics,
    run_metrics,
    with_athlete_id,
)
from paceline.sources.schema import activities_schema
from paceline.sources.storage import publish, read_published

SERIES = {
    "runs": (RUN_TYPES, RUN_MEASURES, RUN_START, run_metrics, RUN_COLUMNS),
    "rides": (RIDE_TYPES, RIDE_MEASURES, RIDE_START, ride_metrics, RIDE_COLUMNS),
}


def activity_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the activity files landing in ``source`` (a folder or a pattern)."""
    reader = spark.readStream.schema(activities_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _day_totals(stream: DataFrame, kind: str, start: dt.date, end: dt.date | None) -> DataFrame:
    types, measures, _, _, _ = SERIES[kind]
    ts = F.col("start_date")
    day = utc_date(ts, is_ntz(stream, "start_date"))
    counted = F.col("type").isin(*types) & (day >= F.lit(start))
    if end is not None:
        counted &= day <= F.lit(end)
    rows = with_athlete_id(stream).where(F.col(ATHLETE).isNotNull()).select(
        ATHLETE,
        F.when(counted, day).alias(DAY),
        *[F.when(counted, F.col(m.input)).alias(m.input) for m in measures],
    )
    return rows.groupBy(ATHLETE, DAY).agg(*partial_aggregates(measures))


def start_daily_stream(
    stream: DataFrame,
    kind: str,
    output_dir: str,
    checkpoint_dir: str,
    start=None,
    end=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the ``kind`` ("runs" or "rides") series from ``stream``.

    ``start`` and ``end`` are inclusive dates; without ``end`` every later day counts.  With ``available_now`` the query
    processes what has landed and stops; otherwise it keeps running.
    """
    _, _, default_start, _, _ = SERIES[kind]
    s, e = as_date(start, default_start), None if end is None else as_date(end, None)
    totals = _day_totals(stream, kind, s, e)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output_dir}/changes/batch_id={batch_id}"
        )

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"daily_{kind}_{abs(hash(output_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Newest totals per (athlete, day): the compacted base, overridden by later batches."""
    changes = spark.read.parquet(f"{output_dir}/changes")
    try:
        base = read_published(spark, f"{output_dir}/base")
    except (FileNotFoundError, AnalysisException):
        base = None
    if base is not None:
        upto = base.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            changes = changes.where(F.col("batch_id") > F.lit(upto)).unionByName(base.select(*changes.columns))
    value_cols = [c for c in changes.columns if c not in (ATHLETE, DAY, "batch_id")]
    return changes.groupBy(ATHLETE, DAY).agg(
        F.max_by(F.struct(*value_cols, "batch_id"), F.col("batch_id")).alias("v")
    ).select(ATHLETE, DAY, "v.*")


def compact_changes(spark: SparkSession, output_dir: str) -> str:
    """Fold the changelog into a new published base of the newest totals per (athlete, day).

    Later reads take the base plus only the batches after it, so reading the series
    costs the size of the state, not of the whole history of updates.  The base is
    published as a new version and becomes visible only once completely written.
    """
    return publish(_newest_state(spark, output_dir), f"{output_dir}/base")


def current_series(spark: SparkSession, kind: str, output_dir: str, start=None, end=None) -> DataFrame:
    """The series as of the last committed micro-batch: newest totals per (athlete, day) on the spine."""
    _, measures, default_start, metrics, columns = SERIES[kind]
    s, e = as_date(start, default_start), as_date(end, None)
    latest = _newest_state(spark, output_dir).drop("batch_id")
    keys = latest.select(ATHLETE).distinct()
    facts = latest.where(F.col(DAY).between(F.lit(s), F.lit(e)))
    daily = spread_over_spine(facts, keys, measures, s, e, [ATHLETE])
    return metrics(daily).select(ATHLETE, *columns)
