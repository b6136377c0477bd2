"""Overlaps, request windows, training load and records against plain loops and reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from paceline.plans import recordings, reference_sql, request_windows, training
from paceline.sources import tables

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)
SCHEMA = "athlete string, id long, start_date timestamp, elapsed_time long, suffer_score double, best_efforts string"
JOBS = {
    "overlapping_recordings": recordings.overlapping_recordings,
    "safe_extract_windows": request_windows.safe_extract_windows,
    "best_effort_records": training.best_effort_records,
}


def activities(spark, rows):
    """Rows of (athlete id, id, seconds after the start, elapsed time, effort score, best efforts)."""
    full = [(None if a is None else json.dumps({"id": a}), i, START + dt.timedelta(seconds=s), *[*rest, None, None, None][:3]) for a, i, s, *rest in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stored_tables_match_reference_sql(spark, small_dir, name):
    got = JOBS[name](tables.activities(spark, small_dir))
    con = duck(small_dir, ["activities"])
    assert_same_rows(rows_of_spark(got, got.columns), rows_of_duck(con, reference_sql.load(name), got.columns))
    assert got.count() > 0


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2]), rng.randrange(60), rng.randrange(0, 200_000, 50), rng.choice([0, 50, 600, 4000, 20_000])) for _ in range(150)]
    # One span that covers everything, one too long for any clock, repeated rows, and rows that are no recordings.
    rows += [(1, 900, 0, 10**7), (2, 901, 100, 2**62), (None, 5, 0, 100), (1, 902, 60, None), (1, 903, 60, -5), *rows[:9]]
    want = {}
    seen = {r for r in rows if r[0] and r[3] and r[3] > 0}
    for a, i, s, e in seen:
        for b, j, t, f in seen:
            shared = min(s + e, t + f) - max(s, t)
            if a == b and i < j and shared > 0:
                want[a, i, j] = max(shared, want.get((a, i, j), 0))
    for slot in (300, recordings.SLOT_S):
        got = recordings.overlapping_recordings(activities(spark, rows), slot).collect()
        assert sorted(map(tuple, got)) == sorted((*key, float(shared)) for key, shared in want.items())


def test_request_windows_match_trying_every_width(spark):
    assert request_windows.most_activities() == 98 and request_windows.most_activities(100, 10) == 89
    rng = random.Random(2)
    rows = [(a, i, rng.choice([rng.randrange(60), rng.random() * 60, 30])) for a, n in ((1, 30), (2, 9), (3, 4), (4, 3)) for i in range(n)]
    rows += rows[:20] + [(5, i, 7) for i in range(5)] + [(6, i, 7.5) for i in range(5)] + [(None, 1, 3)]
    limit = 6  # Four activities are affordable.

    def safe(starts, width):
        return all(sum(t < s < t + width for s in starts) <= 4 for t in range(-width - 1, 62))

    want = {}
    for a in range(1, 7):
        found = {(i, round(s * 1e6)) for b, i, s in rows if b == a}
        starts = [s / 1e6 for _, s in found]
        widths = [w for w in range(100) if safe(starts, w)]
        want[a] = (a, len(found), None if widths[-1] == 99 else widths[-1], 5 in widths)
    for block in (3, 10, request_windows.BLOCK):
        got = request_windows.safe_extract_windows(activities(spark, rows), limit, example_s=5, block=block).collect()
        assert {r.athlete_id: tuple(r) for r in got} == want


@pytest.mark.parametrize(("fitness_days", "fatigue_days"), [(42, 7), (2, 1)])
def test_training_load_matches_a_daily_loop(spark, fitness_days, fatigue_days):
    rng = random.Random(3)
    day = 86_400
    rows = [(a, i, rng.randrange(0, 1500 * day), 1, rng.choice([None, 10.0, 55.5])) for a, n in ((1, 400), (2, 5)) for i in range(n)]
    rows += [*rows[:20], (3, 1, 4000 * day, 1, 5.0), (None, 1, 5, 1, 5.0)]
    end = START.date() + dt.timedelta(days=2500)
    loads = {}
    for a, _, s, _, score in rows:
        if a and s < 2501 * day:
            days = loads.setdefault(a, {})
            days[s // day] = days.get(s // day, 0.0) + (score or 0.0)
    want = []
    for a, days in loads.items():
        fitness = fatigue = 0.0
        for d in range(min(days), 2501):
            load = days.get(d, 0.0)
            fitness += (load - fitness) / fitness_days
            fatigue += (load - fatigue) / fatigue_days
            want.append((a, START.date() + dt.timedelta(days=d), load, fitness, fatigue, fitness - fatigue))
    source = activities(spark, rows)
    got = sorted(map(tuple, training.training_load_by_athlete(source, end, fitness_days, fatigue_days).collect()))
    assert_same_rows(got, sorted(want))
    later = training.training_load_by_athlete(source, end + dt.timedelta(days=99), fitness_days, fatigue_days).where(f"start_date <= '{end}'")
    assert sorted(map(tuple, later.collect())) == got


def test_records_match_a_plain_loop(spark):
    rng = random.Random(4)
    efforts = lambda: json.dumps([{"name": rng.choice(["1k", "5k", "5K "]), "elapsed_time": rng.randrange(90, 130)} for _ in range(2)])
    rows = [(rng.choice([1, 2]), i, rng.randrange(0, 90) * 86_400 // 2, 1, None, efforts()) for i in range(300)]
    odd = ['[{"name": 5, "elapsed_time": 1}, {"name": "1k", "elapsed_time": 1.5}, {"name": "1k"}, 7, null, {"name": "1k", "elapsed_time": 0}]', "[", '{"name": "1k", "elapsed_time": 1}', None]
    rows += [*rows[:30], *((1, 900 + k, 0, 1, None, text) for k, text in enumerate(odd))]
    want, best = [], {}
    flat = sorted((s, e["elapsed_time"], i, a, e["name"]) for a, i, s, _, _, text in rows[:300] for e in json.loads(text))
    for s, seconds, i, a, name in flat:
        held = best.get((a, name))
        if held is None or (seconds < held[1] and s > held[0]):
            want.append([a, name, s, i, seconds, held and held[1] - seconds, True])
            if held:
                held[2][-1] = False
            best[a, name] = (s, seconds, want[-1])
    got = [(r.athlete_id, r.effort, round(r.achieved_at.timestamp() - START.timestamp()), *r[3:]) for r in training.best_effort_records(activities(spark, rows)).collect()]
    assert sorted(got) == sorted(map(tuple, want))
