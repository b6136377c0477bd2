"""Workouts recorded twice under different ids, for example by a watch and a bike computer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import instant_micros, is_ntz
from paceline.plans.series import ATHLETE, with_athlete_id

#: Seconds of a time slot.  Recordings meet in the slots they span.
SLOT_S = 3 * 3600


def recordings(activities: DataFrame) -> DataFrame:
    """Distinct recordings: ``athlete_id``, ``id``, start ``at`` in microseconds and ``elapsed_time`` above 0."""
    start = instant_micros("start_date", is_ntz(activities, "start_date"))
    rows = with_athlete_id(activities).select(ATHLETE, "id", start.alias("at"), "elapsed_time")
    return rows.where("athlete_id is not null and id is not null and at is not null and elapsed_time > 0").distinct()


def overlapping_recordings(activities: DataFrame, slot_s: int = SLOT_S) -> DataFrame:
    """Pairs of one athlete's activities whose time spans share more than 0 seconds.

    One row per athlete and pair (``id_a`` below ``id_b``) with the seconds shared,
    ``overlap_s``; if an id has several recordings, the greatest such number.

    Two spans overlap exactly if the later start lies inside the other span.  So every
    recording looks for later starts in the time slots it spans, which finds each pair once
    and deals a very active athlete out over as many tasks as there are slots.  A very long
    recording stops looking at its athlete's last start.
    """
    slot = lambda micros: F.floor(micros / F.lit(slot_s * 1_000_000))
    starts = recordings(activities)
    last = starts.groupBy(ATHLETE).agg(F.max("at").alias("last"))
    long_span = F.col("elapsed_time") > slot_s
    # Short spans cover two slots at most and need no bound.
    short = starts.where(~long_span).withColumn("until", F.col("at") + F.col("elapsed_time") * 1_000_000)
    long = starts.where(long_span).join(last, ATHLETE)
    until = F.when(F.col("elapsed_time") < (F.col("last") - F.col("at")) / F.lit(1_000_000), F.col("at") + F.col("elapsed_time") * 1_000_000).otherwise(F.col("last"))
    spans = short.unionByName(long.withColumn("until", until).drop("last"))
    spans = spans.select(
        ATHLETE, F.col("id").alias("x"), F.col("at").alias("x_at"), F.col("elapsed_time").alias("x_s"), F.explode(F.sequence(slot(F.col("at")), slot(F.col("until")))).alias("slot")
    )
    later = starts.select(ATHLETE, F.col("id").alias("y"), F.col("at").alias("y_at"), F.col("elapsed_time").alias("y_s"), slot(F.col("at")).alias("slot"))
    gap = (F.col("y_at") - F.col("x_at")) / F.lit(1_000_000)
    met = spans.join(later, [ATHLETE, "slot"]).where((F.col("x") != F.col("y")) & ((gap > 0) | ((gap == 0) & (F.col("x") < F.col("y")))) & (gap < F.col("x_s")))
    shared = F.least(F.col("x_s") - gap, F.col("y_s").cast("double"))
    return met.groupBy(ATHLETE, F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b")).agg(F.max(shared).alias("overlap_s"))
