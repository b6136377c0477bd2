"""Daily rollups over a gap-free date spine.

A daily series has one row per date of an inclusive range (per key, when grouped by
athlete), with NULL measures on days without matching activities.  Instead of the
textbook ``spine LEFT JOIN facts GROUP BY day``, the spine rows are unioned into the
aggregation itself: they carry NULL measures, which ``sum`` and ``avg`` ignore, so a
hash aggregation yields the gap-free series without a join or a sort.  The fact side
is pre-aggregated map-side, so a hot athlete or day costs one partial row per task,
not one shuffled row per activity; per key, the spine is generated in the partitions
where it is merged, so it is never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.columns import is_ntz, round_whole, utc_date, utc_day_start

DAY = "start_date"


@dataclass(frozen=True)
class Measure:
    """One daily measure: ``sum`` of the day's values or their ``mean`` rounded to a whole number."""

    name: str
    kind: str  # "sum" or "rounded_mean"
    source: str | None = None

    @property
    def input(self) -> str:
        return self.source or self.name

    def aggregate(self) -> Column:
        c = F.col(self.input)
        if self.kind == "sum":
            return F.sum(c).alias(self.name)
        if self.kind == "rounded_mean":
            return round_whole(F.avg(c)).alias(self.name)
        raise ValueError(f"unknown measure kind {self.kind!r}")


def date_range_filter(df: DataFrame, start: dt.date, end: dt.date, ts: str = DAY) -> DataFrame:
    """Keep rows whose ``ts`` falls on a UTC day from ``start`` to ``end`` inclusive.

    The bounds are timestamp literals, so the filter reaches the Parquet scan.
    """
    ntz = is_ntz(df, ts)
    lo = utc_day_start(start, ntz)
    hi = utc_day_start(end + dt.timedelta(days=1), ntz)
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive as column ``start_date``; empty if start > end."""
    base = spark.range(1)
    if start > end:
        return base.select(F.lit(None).cast("date").alias(DAY)).where(F.lit(False))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return base.select(F.explode(days).alias(DAY))


def keyed_spine(keys: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (key, date) pair: each key row expanded into the date range, no cross join.

    The keys usually come out of a small shuffle (distinct athletes) that adaptive
    execution would coalesce into a few partitions, after which the expansion would
    multiply each row by the number of days inside those few tasks.  Hash-partitioning
    the keys into the configured shuffle partition count first (an explicit count,
    which adaptive execution keeps) spreads the spine over that many tasks.
    """
    if start > end:
        return keys.select("*", F.lit(None).cast("date").alias(DAY)).where(F.lit(False))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(parts, *keys.columns).select("*", F.explode(days).alias(DAY))


def day_facts(facts: DataFrame, measures: Sequence[Measure], start: dt.date, end: dt.date,
              by: Sequence[str] = (), ts: str = DAY) -> DataFrame:
    """Project activity rows in the range to ``(*by, start_date, measure inputs)``."""
    inputs = list(dict.fromkeys(m.input for m in measures))
    ntz = is_ntz(facts, ts)
    ranged = date_range_filter(facts, start, end, ts)
    return ranged.select(*by, utc_date(F.col(ts), ntz).alias(DAY), *inputs)


def active_days(facts: DataFrame, measures: Sequence[Measure], start: dt.date, end: dt.date,
                by: Sequence[str] = (), ts: str = DAY) -> DataFrame:
    """Daily measures for days that have at least one fact row (no spine)."""
    rows = day_facts(facts, measures, start, end, by, ts)
    return rows.groupBy(*by, DAY).agg(*[m.aggregate() for m in measures])


def partial_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Mergeable per-day state of each measure: its sum, plus a count for means."""
    out = []
    for m in measures:
        out.append(F.sum(m.input).alias(f"{m.name}__sum"))
        if m.kind == "rounded_mean":
            out.append(F.count(m.input).alias(f"{m.name}__n"))
    return out


def final_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Measures from merged per-day state: sums of sums, rounded mean = sum / count."""
    out = []
    for m in measures:
        total = F.sum(f"{m.name}__sum")
        if m.kind == "sum":
            out.append(total.alias(m.name))
        else:
            n = F.sum(f"{m.name}__n")
            out.append(round_whole(F.when(n > 0, total / n)).alias(m.name))
    return out


def spread_over_spine(partials: DataFrame, keys: DataFrame, measures: Sequence[Measure], start: dt.date,
                      end: dt.date, by: Sequence[str]) -> DataFrame:
    """Merge per-(key, day) state onto every (key, date) of the range.

    Both the state and the spine are hash-partitioned by the key into the same number
    of partitions, so the union keeps that partitioning and the final merge runs where
    the spine rows were generated: the spine, the largest data here, is never shuffled.
    """
    parts = int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state_cols = [c for c in partials.columns if c not in (*by, DAY)]
    spine = keyed_spine(keys.select(*by), start, end)
    filler = spine.select(*by, DAY, *[F.lit(None).cast(partials.schema[c].dataType).alias(c) for c in state_cols])
    located = partials.select(*by, DAY, *state_cols).repartition(parts, *by)
    return located.unionByName(filler).groupBy(*by, DAY).agg(*final_aggregates(measures))


def gap_free_daily(
    facts: DataFrame,
    measures: Sequence[Measure],
    start: dt.date,
    end: dt.date,
    by: Sequence[str] = (),
    keys: DataFrame | None = None,
    ts: str = DAY,
) -> DataFrame:
    """One row per (``by`` key, date) from ``start`` to ``end``; idle days have NULL measures.

    ``facts`` must already hold only the rows to measure (e.g. runs).  With ``by``,
    ``keys`` lists every key that gets a spine (e.g. every athlete with any activity),
    one row per key.  Without ``by`` the spine is just the dates, at most one row per
    day, and is unioned straight into the one aggregation.
    """
    rows = day_facts(facts, measures, start, end, by, ts)
    if by:
        if keys is None:
            raise ValueError("a grouped series needs the keys that get a spine")
        partials = rows.groupBy(*by, DAY).agg(*partial_aggregates(measures))
        return spread_over_spine(partials, keys, measures, start, end, by)
    spine = date_spine(facts.sparkSession, start, end)
    filler = spine.select(
        DAY, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c != DAY]
    )
    return rows.unionByName(filler).groupBy(DAY).agg(*[m.aggregate() for m in measures])
