"""Lasting shifts in how long jobs take, compared with a search by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from runwatch.operators.shifts import runtime_shift_dates

SCHEMA = "job_id string, business_date date, status string, duration_seconds long"
START = dt.date(2024, 1, 1)


def _error(values):
    logs = [math.log1p(v) for v in values]
    mean = math.fsum(logs) / len(logs)
    return math.fsum((x - mean) ** 2 for x in logs)


def _median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def _search(rows):
    """Shifts among (date, seconds) rows of one job."""
    options = []
    for day in sorted({d for d, _ in rows}):
        before, after = [s for d, s in rows if d < day], [s for d, s in rows if d >= day]
        if min(len(before), len(after)) >= 20:
            options.append((_error(before) + _error(after), day, _median(before), _median(after)))
    if not options:
        return set()
    least = min(options)[0]
    _, day, low, high = next(o for o in options if o[0] <= least * (1 + 1e-9))
    if low == high or max(low, high) < 1.25 * min(low, high):
        return set()
    sides = [r for r in rows if r[0] < day], [r for r in rows if r[0] >= day]
    return {(day, low, high)} | _search(sides[0]) | _search(sides[1])


def test_shifts_match_brute_force(spark):
    rng = random.Random(5)
    levels = {"steady": [300], "slower": [300, 600], "back": [300, 900, 300], "drift": [100, 140, 200, 300], "zero": [0, 50]}
    rows = []
    for job, seconds in levels.items():
        for day in range(60):
            level = seconds[day * len(seconds) // 60]
            rows += [(job, START + dt.timedelta(day), "SUCCESS", int(level * rng.uniform(0.8, 1.2))) for _ in range(rng.randrange(4))]
    rows += [("steady", START, "FAILED", 10**6)] * 50 + [("few", START + dt.timedelta(i), "SUCCESS", 10**i) for i in range(9)]
    found = [tuple(r) for r in runtime_shift_dates(spark.createDataFrame(rows, SCHEMA)).collect()]
    expected = {
        (job, *shift) for job in levels for shift in _search([(d, s) for j, d, status, s in rows if j == job and status == "SUCCESS"])
    }
    assert set(found) == expected and len(found) == len(expected) >= 5


def test_constant_durations_and_no_runs(spark):
    rows = [("same", START + dt.timedelta(i), "SUCCESS", 60) for i in range(50)]
    assert runtime_shift_dates(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert runtime_shift_dates(spark.createDataFrame([], SCHEMA)).count() == 0
