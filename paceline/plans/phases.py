"""Periods of steady pace in every athlete's running history."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.plans.series import ATHLETE, active_run_days

MIN_DAYS = 10
PENALTY = 2.0


def split_steady(values: np.ndarray, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> list[int]:
    """Ends of the phases into which ``values`` split most cheaply.

    A phase costs its squared distances from its mean, plus ``penalty`` times the variance of
    all values times the logarithm of their number.  Splits of equal cost (to a billionth of
    the total variation) go to fewer phases, then to earlier ends.
    """
    n = len(values)
    if n < 2 * min_days:
        return [n] if n else []
    centred = values - values.mean()
    variance = float((centred**2).mean())
    fixed, tie = penalty * variance * math.log(n), 1e-9 * n * variance
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    # Best split of all values from each place on: its cost, number of phases and first end.
    cost, phases, first = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0.0
    for start in range(n - min_days, -1, -1):
        ends = np.arange(start + min_days, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + fixed + cost[ends]
        tied = ends[total <= total.min() + tie]
        best = tied[np.argmin(phases[tied])]
        cost[start], phases[start], first[start] = total[best - ends[0]], phases[best] + 1, best
    found = [int(first[0])]
    while found[-1] < n:
        found.append(int(first[found[-1]]))
    return found


def pace_phases(activities: DataFrame, start=None, end=None, min_days: int = MIN_DAYS, penalty: float = PENALTY) -> DataFrame:
    """Split each athlete's daily run pace into consecutive phases of at least ``min_days`` days with runs.

    One row per phase with its first and last date, its number of days and their mean pace.
    An athlete's history holds one value a day at most, so it fits into one task.
    """
    if min_days < 1:
        raise ValueError("a phase needs at least one day")
    days = active_run_days(activities, start, end, by_athlete=True).where(F.col("average_pace_decimal").isNotNull())

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("start_date", ignore_index=True)
        ends = split_steady(rows.pace.to_numpy(), min_days, penalty)
        found = [(rows.athlete_id[0], k + 1, rows.start_date[lo], rows.start_date[hi - 1], hi - lo, rows.pace[lo:hi].mean()) for k, (lo, hi) in enumerate(zip([0, *ends], ends))]
        return pd.DataFrame(found, columns=[ATHLETE, "phase", "first_date", "last_date", "days", "mean_pace"])

    pace = days.select(ATHLETE, "start_date", F.col("average_pace_decimal").alias("pace"))
    return pace.groupBy(ATHLETE).applyInPandas(split, f"{ATHLETE} bigint, phase int, first_date date, last_date date, days bigint, mean_pace double")
