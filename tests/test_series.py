"""Daily running and cycling series: hand-checked rows and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paceline.plans import series
from paceline.sources import tables

UTC = dt.timezone.utc

# Hand-made activities covering two runs in a day, both ends of a UTC day, rounding
# ties, zero divisors, a pace over an hour, a ride without power and other types.
GOLDEN = [
    (1, "Run", dt.datetime(2024, 1, 1, 6, 0, 0, tzinfo=UTC), 5000.0, 1500, 20.0, 150.0, None),
    (2, "Run", dt.datetime(2024, 1, 1, 23, 59, 59, tzinfo=UTC), 10000.0, 3900, 40.0, 151.0, None),
    (3, "Ride", dt.datetime(2024, 1, 2, 0, 0, 0, tzinfo=UTC), 30000.0, 3600, 300.0, 140.0, 200.0),
    (4, "VirtualRide", dt.datetime(2024, 1, 2, 18, 0, 0, tzinfo=UTC), 15000.0, 1800, 100.0, None, 205.0),
    (5, "Run", dt.datetime(2024, 1, 3, 7, 0, 0, tzinfo=UTC), 1000.0, 246, 0.0, None, None),
    (6, "Ride", dt.datetime(2024, 1, 3, 12, 0, 0, tzinfo=UTC), 5000.0, 0, 0.0, None, 100.0),
    (7, "Run", dt.datetime(2024, 1, 4, 7, 0, 0, tzinfo=UTC), 0.0, 600, 0.0, 120.0, None),
    (8, "Run", dt.datetime(2024, 1, 5, 7, 0, 0, tzinfo=UTC), 8000.0, 29520, 0.0, 130.0, None),
    (9, "Ride", dt.datetime(2024, 1, 5, 18, 0, 0, tzinfo=UTC), 20000.0, 3600, 100.0, None, None),
    (10, "Walk", dt.datetime(2024, 1, 6, 9, 0, 0, tzinfo=UTC), 3000.0, 2400, 5.0, 90.0, None),
    (11, "Run", dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC), 7000.0, 2100, 0.0, 160.0, None),
]
GOLDEN_SCHEMA = (
    "id bigint, type string, start_date timestamp, distance double, moving_time bigint, "
    "total_elevation_gain double, average_heartrate double, average_watts double"
)


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    return df.withColumn("athlete", F.lit('{"id": 7, "resource_state": 1}'))


def by_day(df):
    return {r["start_date"]: r for r in df.collect()}


def test_golden_runs(golden):
    out = by_day(
        series.daily_runs(golden, "2024-01-01", "2024-01-06").withColumn("pace_us", F.unix_micros("average_pace_dt"))
    )
    assert len(out) == 6
    d = dt.date
    r = out[d(2024, 1, 1)]
    assert (r.moving_time, r.distance, r.average_heartrate, r.distance_km, r.average_pace_decimal) == (5400, 15000.0, 151.0, 15.0, 6.0)
    assert r.pace_us == 6 * 60_000_000
    assert out[d(2024, 1, 2)].moving_time is None and out[d(2024, 1, 2)].distance is None
    r = out[d(2024, 1, 3)]
    assert r.average_heartrate is None and r.average_pace_decimal == pytest.approx(4.1)
    assert r.pace_us == 246_000_000
    r = out[d(2024, 1, 4)]
    assert r.distance == 0.0 and r.average_pace_decimal is None and r.pace_us is None
    assert out[d(2024, 1, 5)].average_pace_decimal == pytest.approx(61.5)
    assert out[d(2024, 1, 6)].moving_time is None


def test_golden_rides(golden):
    out = by_day(series.daily_rides(golden, "2024-01-01", "2024-01-06"))
    d = dt.date
    assert len(out) == 6
    r = out[d(2024, 1, 2)]
    assert (r.moving_time, r.distance, r.total_elevation_gain, r.average_watts, r.distance_km, r.average_speed) == (
        5400, 45000.0, 400.0, 203.0, 45.0, 30.0)
    r = out[d(2024, 1, 3)]
    assert r.moving_time == 0 and r.average_speed is None and r.average_watts == 100.0
    r = out[d(2024, 1, 5)]
    assert r.average_watts is None and r.average_speed == 20.0
    for day in (d(2024, 1, 1), d(2024, 1, 4), d(2024, 1, 6)):
        assert out[day].moving_time is None and out[day].average_speed is None


def test_reversed_range_is_empty(golden):
    assert series.daily_runs(golden, "2024-01-06", "2024-01-01").count() == 0
    assert series.daily_rides_by_athlete(golden, "2024-01-06", "2024-01-01").count() == 0


def test_single_athlete_matches_filtered_table(golden, spark):
    other = golden.withColumn("athlete", F.lit('{"id": 8, "resource_state": 1}')).withColumn("distance", F.lit(1.0))
    both = golden.unionByName(other)
    a = series.daily_runs_for_athlete(both, 7, "2024-01-01", "2024-01-06")
    b = series.daily_runs(golden, "2024-01-01", "2024-01-06")
    cols = series.RUN_COLUMNS
    assert sorted(map(tuple, a.select(cols).collect()), key=repr) == sorted(map(tuple, b.select(cols).collect()), key=repr)
    nobody = series.daily_rides_for_athlete(both, 999, "2024-01-01", "2024-01-06")
    assert nobody.count() == 6 and nobody.where("moving_time is not null").count() == 0


def test_filters_reach_the_scan(spark, small_dir):
    plan = series.daily_runs(tables.activities(spark, small_dir), "2023-01-01", "2023-12-31")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(type,Run)" in plan
    assert "GreaterThanOrEqual(start_date" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_wall_clock_timestamps_give_the_same_days(spark):
    # The same rows with start_date as TIMESTAMP_NTZ holding UTC wall-clock time.
    naive = [(*r[:2], r[2].replace(tzinfo=None), *r[3:]) for r in GOLDEN]
    ntz = spark.createDataFrame(naive, GOLDEN_SCHEMA.replace("start_date timestamp", "start_date timestamp_ntz"))
    ntz = ntz.withColumn("athlete", F.lit('{"id": 7, "resource_state": 1}'))
    aware = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA).withColumn("athlete", F.lit('{"id": 7, "resource_state": 1}'))
    for job in (series.daily_runs, series.daily_rides_by_athlete):
        a = job(ntz, "2024-01-01", "2024-01-06").drop("average_pace_dt")
        b = job(aware, "2024-01-01", "2024-01-06").drop("average_pace_dt")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
