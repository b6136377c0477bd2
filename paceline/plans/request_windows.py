"""How wide an athlete's lookback window may be before one extract breaks the upstream request limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paceline.functions.columns import instant_micros, is_ntz
from paceline.operators.paging import PER_PAGE
from paceline.plans.extract import SHORT_WINDOW_LIMIT
from paceline.plans.series import ATHLETE, with_athlete_id

#: The lookback window that the extract's settings show as an example: three days.
EXAMPLE_WINDOW_S = 259_200
#: Ranks of one athlete that a task looks through at once.
BLOCK = 10_000


def most_activities(limit: int = SHORT_WINDOW_LIMIT, per_page: int = PER_PAGE) -> int:
    """Most activities one extract can fetch with ``limit`` requests: one each, the list pages and a token."""
    return max((n for n in range(limit) if n + n // per_page + 2 <= limit), default=0)


def safe_extract_windows(activities: DataFrame, limit: int = SHORT_WINDOW_LIMIT, example_s: int = EXAMPLE_WINDOW_S, block: int = BLOCK) -> DataFrame:
    """Per athlete: distinct ``activities``, the widest safe window ``window_s`` and whether the example is safe.

    If ``n`` activities are affordable, a window is too wide once it can hold ``n + 1``; the
    narrowest span over that many starts in a row sets the limit.  NULL: every width is safe.

    Starts are ranked by hour first, from running counts, so that no task has to sort all
    activities of one athlete.  Spans are then measured in blocks of ranks that overlap by
    ``n``.  Of starts at the same instant, ``n + 1`` already decide, so more are not ranked.
    """
    n = most_activities(limit)
    start = instant_micros("start_date", is_ntz(activities, "start_date"))
    pairs = with_athlete_id(activities).select(ATHLETE, "id", start.alias("at")).where("athlete_id is not null and id is not null and at is not null").distinct()
    moments = pairs.groupBy(ATHLETE, "at").agg(F.count("*").alias("found")).withColumn("hour", F.floor(F.col("at") / F.lit(3_600_000_000)))
    kept = F.least("found", F.lit(n + 1))
    before = F.sum("kept").over(Window.partitionBy(ATHLETE).orderBy("hour")) - F.col("kept")
    hours = moments.groupBy(ATHLETE, "hour").agg(F.sum("found").alias("found"), F.sum(kept).alias("kept")).withColumn("before", before)
    starts = moments.select(ATHLETE, "hour", F.explode(F.array_repeat("at", kept.cast("int"))).alias("at"))
    in_hour = F.row_number().over(Window.partitionBy(ATHLETE, "hour").orderBy("at")) - 1
    ranked = starts.withColumn("rank", in_hour).join(hours.select(ATHLETE, "hour", "before"), [ATHLETE, "hour"]).select(ATHLETE, "at", (F.col("before") + F.col("rank")).alias("rank"))
    own = F.floor(F.col("rank") / F.lit(block))
    # The first ranks of a block also end spans that begin in earlier blocks.
    dealt = ranked.select(ATHLETE, "at", "rank", F.explode(F.sequence(F.greatest(F.floor((F.col("rank") - n) / F.lit(block)), F.lit(0)), own)).alias("block"))
    last = F.lead("at", n).over(Window.partitionBy(ATHLETE, "block").orderBy("rank"))
    # Windows begin and end at whole seconds, and both ends are left out.
    width = F.floor(F.col("last") / F.lit(1_000_000)) - F.ceil(F.col("at") / F.lit(1_000_000)) + 1
    widths = dealt.withColumn("last", last).groupBy(ATHLETE).agg(F.min(width).cast("bigint").alias("window_s"))
    counts = hours.groupBy(ATHLETE).agg(F.sum("found").alias("activities"))
    return counts.join(widths, ATHLETE).select(ATHLETE, "activities", "window_s", F.coalesce(F.col("window_s") >= example_s, F.lit(True)).alias("example_safe"))
