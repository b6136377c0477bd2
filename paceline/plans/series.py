"""Gap-free daily running and cycling series.

The running series sums each UTC day's moving time and distance of activities whose
``type`` is exactly ``Run`` (so trail runs count; ``sport_type`` is ignored), takes the
rounded mean heart rate, and derives kilometres and pace.  The cycling series does the
same for ``Ride`` and ``VirtualRide`` with elevation gain, rounded mean power and
speed.  Pace and speed are ratios of the day's sums; heart rate and power are plain
means of the activities' values.  Every date of the range appears; a day with no
matching activity has NULL measures.  A zero divisor gives a NULL pace or speed.

Each series comes for the whole table, for every athlete at once (one row per
athlete and date, athletes being everyone with any activity), or for one athlete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import (
    as_date,
    athlete_id,
    distance_km,
    pace_min_per_km,
    pace_timestamp,
    speed_kmh,
)
from paceline.operators.daily import Measure, active_days, gap_free_daily

RUN_START = dt.date(2022, 7, 1)
RIDE_START = dt.date(2022, 3, 1)
RUN_TYPES = ("Run",)
RIDE_TYPES = ("Ride", "VirtualRide")

RUN_MEASURES = (
    Measure("moving_time", "sum"),
    Measure("distance", "sum"),
    Measure("average_heartrate", "rounded_mean"),
)
RIDE_MEASURES = (
    Measure("moving_time", "sum"),
    Measure("distance", "sum"),
    Measure("total_elevation_gain", "sum"),
    Measure("average_watts", "rounded_mean"),
)

RUN_COLUMNS = [
    "start_date",
    "moving_time",
    "distance",
    "average_heartrate",
    "distance_km",
    "average_pace_decimal",
    "average_pace_dt",
]
RIDE_COLUMNS = [
    "start_date",
    "moving_time",
    "distance",
    "total_elevation_gain",
    "average_watts",
    "distance_km",
    "average_speed",
]

ATHLETE = "athlete_id"


def with_athlete_id(activities: DataFrame) -> DataFrame:
    """Add ``athlete_id``, the integer id inside the athlete JSON."""
    return activities.withColumn(ATHLETE, athlete_id("athlete"))


def runs(activities: DataFrame) -> DataFrame:
    """Activities whose legacy ``type`` is exactly ``Run``."""
    return activities.where(F.col("type").isin(*RUN_TYPES))


def rides(activities: DataFrame) -> DataFrame:
    """Activities whose legacy ``type`` is exactly ``Ride`` or ``VirtualRide``."""
    return activities.where(F.col("type").isin(*RIDE_TYPES))


def athletes(activities: DataFrame) -> DataFrame:
    """Every athlete with at least one activity of any type and date."""
    return with_athlete_id(activities).select(ATHLETE).where(F.col(ATHLETE).isNotNull()).distinct()


def run_metrics(daily: DataFrame) -> DataFrame:
    """Kilometres, pace in decimal minutes per km and pace as an instant after the epoch."""
    km = distance_km("distance")
    pace = pace_min_per_km("moving_time", km)
    return daily.select(
        *[c for c in daily.columns if c not in RUN_COLUMNS],
        "start_date",
        F.col("moving_time").cast("bigint").alias("moving_time"),
        F.col("distance").cast("double").alias("distance"),
        F.col("average_heartrate").cast("double").alias("average_heartrate"),
        km.alias("distance_km"),
        pace.alias("average_pace_decimal"),
        pace_timestamp(pace).alias("average_pace_dt"),
    )


def ride_metrics(daily: DataFrame) -> DataFrame:
    """Kilometres and speed in km/h recomputed from the day's sums."""
    km = distance_km("distance")
    return daily.select(
        *[c for c in daily.columns if c not in RIDE_COLUMNS],
        "start_date",
        F.col("moving_time").cast("bigint").alias("moving_time"),
        F.col("distance").cast("double").alias("distance"),
        F.col("total_elevation_gain").cast("double").alias("total_elevation_gain"),
        F.col("average_watts").cast("double").alias("average_watts"),
        km.alias("distance_km"),
        speed_kmh(km, "moving_time").alias("average_speed"),
    )


def daily_runs(activities: DataFrame, start=None, end=None) -> DataFrame:
    """The daily running series of the whole table from ``start`` to ``end`` (inclusive)."""
    s, e = as_date(start, RUN_START), as_date(end, None)
    return run_metrics(gap_free_daily(runs(activities), RUN_MEASURES, s, e))


def daily_rides(activities: DataFrame, start=None, end=None) -> DataFrame:
    """The daily cycling series of the whole table from ``start`` to ``end`` (inclusive)."""
    s, e = as_date(start, RIDE_START), as_date(end, None)
    return ride_metrics(gap_free_daily(rides(activities), RIDE_MEASURES, s, e))


def daily_runs_by_athlete(activities: DataFrame, start=None, end=None) -> DataFrame:
    """The daily running series of every athlete, one row per athlete and date."""
    s, e = as_date(start, RUN_START), as_date(end, None)
    tagged = with_athlete_id(activities)
    facts = runs(tagged).where(F.col(ATHLETE).isNotNull())
    daily = gap_free_daily(facts, RUN_MEASURES, s, e, by=[ATHLETE], keys=athletes(activities))
    return run_metrics(daily).select(ATHLETE, *RUN_COLUMNS)


def daily_rides_by_athlete(activities: DataFrame, start=None, end=None) -> DataFrame:
    """The daily cycling series of every athlete, one row per athlete and date."""
    s, e = as_date(start, RIDE_START), as_date(end, None)
    tagged = with_athlete_id(activities)
    facts = rides(tagged).where(F.col(ATHLETE).isNotNull())
    daily = gap_free_daily(facts, RIDE_MEASURES, s, e, by=[ATHLETE], keys=athletes(activities))
    return ride_metrics(daily).select(ATHLETE, *RIDE_COLUMNS)


def most_active_athlete(activities: DataFrame) -> DataFrame:
    """One-row DataFrame: the athlete with the most activities (smallest id on ties)."""
    counts = with_athlete_id(activities).where(F.col(ATHLETE).isNotNull()).groupBy(ATHLETE).count()
    return counts.orderBy(F.col("count").desc(), F.col(ATHLETE)).limit(1).select(ATHLETE)


def for_athlete(activities: DataFrame, athlete: int | DataFrame) -> DataFrame:
    """Rows of one athlete, given as an id or as a one-row DataFrame of ``athlete_id``.

    For an id, a cheap text test on the JSON runs first, then the exact id test.  A
    one-row DataFrame is joined by broadcast: its size is bounded by construction.
    """
    if isinstance(athlete, DataFrame):
        chosen = F.broadcast(athlete.select(ATHLETE).limit(1))
        return with_athlete_id(activities).join(chosen, ATHLETE, "left_semi").drop(ATHLETE)
    needle = str(int(athlete))
    return activities.where(F.col("athlete").contains(needle)).where(athlete_id("athlete") == F.lit(int(athlete)))


def daily_runs_for_athlete(activities: DataFrame, athlete: int | DataFrame, start=None, end=None) -> DataFrame:
    """The single-athlete running series: ``daily_runs`` over that athlete's rows alone."""
    return daily_runs(for_athlete(activities, athlete), start, end)


def daily_rides_for_athlete(activities: DataFrame, athlete: int | DataFrame, start=None, end=None) -> DataFrame:
    """The single-athlete cycling series: ``daily_rides`` over that athlete's rows alone."""
    return daily_rides(for_athlete(activities, athlete), start, end)


def active_run_days(activities: DataFrame, start=None, end=None, by_athlete: bool = False) -> DataFrame:
    """Run series restricted to days that have runs (all other days are all-NULL)."""
    s, e = as_date(start, RUN_START), as_date(end, None)
    by = [ATHLETE] if by_athlete else []
    facts = runs(with_athlete_id(activities) if by_athlete else activities)
    if by_athlete:
        facts = facts.where(F.col(ATHLETE).isNotNull())
    return run_metrics(active_days(facts, RUN_MEASURES, s, e, by=by))


def active_ride_days(activities: DataFrame, start=None, end=None, by_athlete: bool = False) -> DataFrame:
    """Ride series restricted to days that have rides (all other days are all-NULL)."""
    s, e = as_date(start, RIDE_START), as_date(end, None)
    by = [ATHLETE] if by_athlete else []
    facts = rides(with_athlete_id(activities) if by_athlete else activities)
    if by_athlete:
        facts = facts.where(F.col(ATHLETE).isNotNull())
    return ride_metrics(active_days(facts, RIDE_MEASURES, s, e, by=by))
