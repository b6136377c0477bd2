"""Lookback windows of an extract: which activities a run with a given clock covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.columns import instant_micros, is_ntz


def lookback_bounds(now_s: int, offset_s: int, window_s: int) -> tuple[int, int]:
    """(after, before) in epoch seconds: before = now - offset, after = before - window."""
    before = int(now_s) - int(offset_s)
    return before - int(window_s), before


def lookback_filter(df: DataFrame, now_s: int, offset_s: int, window_s: int, ts: str = "start_date") -> DataFrame:
    """Keep rows whose ``ts`` is strictly between the window's bounds.

    A row exactly on either bound is outside, so adjacent windows never both keep
    it.  The bounds are literals, so the filter reaches the Parquet scan.
    """
    after, before = lookback_bounds(now_s, offset_s, window_s)
    if is_ntz(df, ts):
        us = instant_micros(F.col(ts), True)
        return df.where((us > F.lit(after * 1_000_000)) & (us < F.lit(before * 1_000_000)))
    lo = F.timestamp_micros(F.lit(after * 1_000_000))
    hi = F.timestamp_micros(F.lit(before * 1_000_000))
    return df.where((F.col(ts) > lo) & (F.col(ts) < hi))
