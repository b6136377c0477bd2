"""What an athlete's training adds up to: daily load, fitness and form, and personal records."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import as_date, is_ntz, strict_json, utc_date
from paceline.plans.series import ATHLETE, with_athlete_id

FITNESS_DAYS = 42
FATIGUE_DAYS = 7


def daily_load(activities: DataFrame, end=None) -> DataFrame:
    """Summed effort scores per athlete and UTC date, every date from the athlete's first activity to ``end``.

    Each day with activities also brings the idle days up to the next one, so the dates
    need neither a calendar nor a join.
    """
    last = F.unix_date(F.lit(as_date(end, None)))
    day = F.unix_date(utc_date("start_date", is_ntz(activities, "start_date")))
    scores = with_athlete_id(activities).select(ATHLETE, day.alias("day"), "suffer_score").where(F.col(ATHLETE).isNotNull() & (F.col("day") <= last))
    days = scores.groupBy(ATHLETE, "day").agg(F.coalesce(F.sum("suffer_score"), F.lit(0.0)).cast("double").alias("load"))
    following = F.lead("day").over(Window.partitionBy(ATHLETE).orderBy("day"))
    until = F.coalesce(following - 1, last)
    spread = days.withColumn("until", until).select(ATHLETE, "load", F.posexplode(F.sequence("day", "until")).alias("idle", "day"))
    return spread.select(ATHLETE, "day", F.when(F.col("idle") == 0, F.col("load")).otherwise(0.0).alias("load"))


def training_load_by_athlete(activities: DataFrame, end=None, fitness_days: int = FITNESS_DAYS, fatigue_days: int = FATIGUE_DAYS) -> DataFrame:
    """Daily ``load``, ``fitness``, ``fatigue`` and ``form`` of every athlete up to ``end`` (default: today, UTC).

    Fitness moves towards the day's load by one part in ``fitness_days``, fatigue by one in
    ``fatigue_days``, both from 0; form is their difference.

    A day's value is the sum of all loads so far, each shrunk by a constant factor for every
    day since.  Dates are cut into stretches so long that loads from before the previous
    stretch have shrunk below what a double can show beside others (to 1e-100), yet so short
    that the factors stay in range.  A day then needs its own stretch up to that day and the
    previous stretch as a whole.
    """
    loads = daily_load(activities, end)
    fitness = _trailing(loads, "fitness", fitness_days)
    both = _trailing(fitness, "fatigue", fatigue_days)
    return both.select(ATHLETE, F.date_from_unix_date("day").alias("start_date"), "load", "fitness", "fatigue", (F.col("fitness") - F.col("fatigue")).alias("form"))


def _trailing(loads: DataFrame, name: str, days: int) -> DataFrame:
    """Add ``name``: the value that moves towards each day's load by one part in ``days``."""
    if days < 1:
        raise ValueError(f"{name} needs at least one day, not {days}")
    if days == 1:
        return loads.withColumn(name, F.col("load"))
    keep = 1 - 1 / days
    stretch = int(100 * math.log(10) / -math.log(keep)) + 1
    power = lambda exponent: F.pow(F.lit(keep), exponent)
    place: Column = F.pmod("day", F.lit(stretch))
    rows = loads.withColumn("stretch", F.floor(F.col("day") / F.lit(stretch)))
    so_far = F.sum(F.col("load") / power(place)).over(Window.partitionBy(ATHLETE, "stretch").orderBy("day")) * power(place)
    # What the whole stretch is worth on the first day of the next one.
    worth = rows.groupBy(ATHLETE, (F.col("stretch") + 1).alias("stretch")).agg(F.sum(F.col("load") * power(stretch - place)).alias("carried"))
    carried = F.coalesce("carried", F.lit(0.0)) * power(place)
    return rows.join(worth, [ATHLETE, "stretch"], "left").select(*loads.columns, ((so_far + carried) / days).alias(name))


def best_efforts(activities: DataFrame) -> DataFrame:
    """Fastest effort per athlete, effort name and start: ``athlete_id``, ``effort``, ``achieved_at``, ``elapsed_time``, ``activity_id``.

    Efforts need a text name and a whole number of seconds above 0.  Ties go to the smallest id.
    """
    rows = with_athlete_id(activities).select(ATHLETE, "id", "start_date", F.explode(strict_json("best_efforts", "array<variant>")).alias("e"))
    value = lambda key: f"try_variant_get(e, '$.{key}', 'variant')"
    text = f"schema_of_variant({value('name')}) = 'STRING'"
    whole = f"schema_of_variant({value('elapsed_time')}) = 'BIGINT'"
    efforts = rows.where(f"athlete_id is not null and {text} and {whole}").select(
        ATHLETE, F.expr("try_variant_get(e, '$.name', 'string')").alias("effort"), F.col("start_date").alias("achieved_at"),
        F.struct(F.expr("try_variant_get(e, '$.elapsed_time', 'bigint')").alias("elapsed_time"), F.col("id").alias("activity_id")).alias("e"),
    )
    return efforts.where("e.elapsed_time > 0").groupBy(ATHLETE, "effort", "achieved_at").agg(F.min("e").alias("e")).select(ATHLETE, "effort", "achieved_at", "e.*")


def best_effort_records(activities: DataFrame) -> DataFrame:
    """Personal records: efforts strictly faster than all earlier ones of that athlete and name.

    ``improvement_s`` is the gain on the previous record (NULL for the first) and
    ``is_current`` marks the latest.

    Records of a single week are found first.  The fastest of all earlier efforts is always a
    record of its own week, so comparing these few gives the same result, and no task has to
    look through all efforts of an athlete.
    """
    week = F.floor(F.unix_date(utc_date("achieved_at", is_ntz(activities, "start_date"))) / 7)
    efforts = best_efforts(activities).withColumn("week", week)
    whole = Window.partitionBy(ATHLETE, "effort").orderBy("achieved_at")

    def records(rows: DataFrame, window) -> DataFrame:
        fastest = F.min("elapsed_time").over(window.rowsBetween(Window.unboundedPreceding, -1))
        return rows.withColumn("fastest", fastest).where("fastest is null or elapsed_time < fastest").drop("fastest")

    found = records(records(efforts, Window.partitionBy(ATHLETE, "effort", "week").orderBy("achieved_at")), whole)
    return found.select(
        ATHLETE, "effort", "achieved_at", "activity_id", "elapsed_time",
        (F.lag("elapsed_time").over(whole) - F.col("elapsed_time")).alias("improvement_s"),
        F.lead("elapsed_time").over(whole).isNull().alias("is_current"),
    )
