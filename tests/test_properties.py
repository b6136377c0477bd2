"""Properties of the daily series on generated activities."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paceline.plans import series

UTC = dt.timezone.utc
START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 10)
SCHEMA = ("athlete string, type string, start_date timestamp, distance double, moving_time bigint, "
          "total_elevation_gain double, average_heartrate double, average_watts double")

# Made-up activities: a few athletes, a few types, times around and inside the range,
# half-unit measures (exact in any summation order) and missing readings.
halves = st.one_of(st.none(), st.integers(0, 4000).map(lambda v: v / 2))
activity = st.tuples(
    st.sampled_from(['{"id": 1}', '{"id": 2}', '{"id": 3}', '{"name": "no id"}']),
    st.sampled_from(["Run", "Ride", "VirtualRide", "Walk", None, "run"]),
    st.integers(-2 * 86400, 12 * 86400).map(
        lambda s: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=s)),
    halves,
    st.one_of(st.none(), st.integers(0, 20000)),
    halves,
    halves,
    halves,
)


def frame(spark, rows, parts):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(activity, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_runs_by_athlete_properties(spark, rows, parts):
    df = frame(spark, rows, parts)
    out = series.daily_runs_by_athlete(df, START, END).collect()
    athletes = {json.loads(a).get("id") for a, *_ in rows} - {None}
    days = (END - START).days + 1
    assert len(out) == len(athletes) * days
    assert len({(r.athlete_id, r.start_date) for r in out}) == len(out)

    in_range = [r for r in rows if r[1] == "Run" and START <= r[2].date() <= END and json.loads(r[0]).get("id")]
    want_distance = sum(r[3] for r in in_range if r[3] is not None)
    assert sum(r.distance or 0 for r in out) == want_distance
    want_time = sum(r[4] for r in in_range if r[4] is not None)
    assert sum(r.moving_time or 0 for r in out) == want_time

    other = series.daily_runs_by_athlete(frame(spark, rows, 1), START, END).collect()
    assert sorted(map(tuple, out), key=repr) == sorted(map(tuple, other), key=repr)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(activity, min_size=1, max_size=30))
def test_series_do_not_depend_on_session_zone(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    before = series.daily_rides(df, START, END).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = series.daily_rides(spark.createDataFrame(rows, SCHEMA), START, END).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)
