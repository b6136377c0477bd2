"""Edits between versions, vanished activities, renewed charts and pace phases against plain versions."""

from __future__ import annotations

import glob
import itertools
import json
import math
import os
import random

import numpy as np
from paceline.plans import changes, phases
from paceline.sources import tables


def differences(a, b, path=""):
    """Plain recursive comparison of two parsed documents."""
    if isinstance(a, dict) and isinstance(b, dict):
        out = []
        for k in {*a, *b}:
            name = f"{path}/" + k.replace("~", "~0").replace("/", "~1")
            out += differences(a[k], b[k], name) if k in a and k in b else [(name, "removed" if k in a else "added")]
        return out
    if isinstance(a, list) and isinstance(b, list):
        both = [d for k, (x, y) in enumerate(zip(a, b)) for d in differences(x, y, f"{path}/{k}")]
        return both + [(f"{path}/{k}", "removed" if len(a) > len(b) else "added") for k in range(min(len(a), len(b)), max(len(a), len(b)))]
    return [] if a == b and isinstance(a, bool) == isinstance(b, bool) else [(path, "changed")]


def test_changes_of_odd_documents():
    old = '{"a": 5, "b": [1, {"x/y~": 1}], "c": null, "d": true, "e": 1.10, "g": {"h": 1}, "i": 123456789.123456789123}'
    new = '{"a": 5.0, "b": [1, {"x/y~": 2}, 3], "d": 1, "e": 1.1, "f": null, "g": [1], "i": 123456789.123456789124}'
    assert sorted(changes.json_changes(old, new)) == [
        ("/b/1/x~1y~0", "changed", "1", "2"), ("/b/2", "added", None, "3"), ("/c", "removed", "null", None), ("/d", "changed", "true", "1"),
        ("/f", "added", None, "null"), ("/g", "changed", '{"h":1}', "[1]"), ("/i", "changed", "123456789.123456789123", "123456789.123456789124"),
    ]


def test_phases_match_trying_all_splits():
    rng = random.Random(9)
    for trial in range(60):
        n, low, penalty = rng.randrange(1, 13), rng.choice([1, 2, 3]), rng.choice([0.1, 0.5, 2.0])
        values = np.array([rng.choice([5.0, 5.5, 7.0]) + (rng.random() if trial % 2 else 0) for _ in range(n)])
        variance, options = values.var(), []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                ends = [*cuts, n]
                parts = [values[a:b] for a, b in zip([0, *cuts], ends)]
                if min(map(len, parts)) >= low or k == 0:
                    options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * penalty * variance * math.log(n), len(parts), ends))
        least = min(options)[0]
        want = min((parts, ends) for cost, parts, ends in options if cost <= least + 1e-9 * n * variance)[1] if n >= 2 * low else [n]
        assert phases.split_steady(values, low, penalty) == want


def test_phases_cover_each_running_history(spark, small_dir):
    found = phases.pace_phases(tables.activities(spark, small_dir), min_days=5, penalty=0.5).toPandas()
    days = phases.active_run_days(tables.activities(spark, small_dir), by_athlete=True).where("average_pace_decimal is not null").toPandas()
    assert found.groupby("athlete_id").days.sum().to_dict() == days.groupby("athlete_id").size().to_dict()
    assert found.groupby("athlete_id").phase.max().max() > 1
