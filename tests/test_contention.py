"""Jobs that run while another one fails on a lock, on made-up runs with one busy job."""

from __future__ import annotations

import datetime as dt
import random

from runwatch.operators import contention
from tests import builders as b


def _runs():
    """Made-up runs over two days: ``busy`` starts every five minutes, the others now and then."""
    draw = random.Random(7)
    start = b.ts("2024-01-01 22:00:00")
    runs = [("busy", start + dt.timedelta(minutes=5 * n), draw.choice([240, 300, 1900])) for n in range(300)]
    runs += [(f"job_{n % 9}", start + dt.timedelta(minutes=draw.randrange(1500)), draw.randrange(60, 9000)) for n in range(150)]
    return [(job, at, at + dt.timedelta(seconds=s), *draw.choice([("FAILED", "TARGET_LOCK"), ("SUCCESS", None)])) for job, at, s in runs]


def _expected(runs):
    found = {}
    for job in {r[0] for r in runs}:
        own = [(n, r) for n, r in enumerate(runs) if r[0] == job]
        for other in {r[0] for r in runs}:
            met = [any(k != n and o[0] == other and o[1] < r[2] and r[1] < o[2] for k, o in enumerate(runs)) for n, r in own]
            locked = [m for m, (_, r) in zip(met, own) if r[4]]
            usual = [m for m, (_, r) in zip(met, own) if not r[4]]
            if sum(locked) >= 2:
                found[job, other] = (sum(locked), sum(locked) / len(locked), sum(usual) / len(usual) if usual else None)
    return found


def test_each_run_is_counted_once_per_other_job(spark):
    runs = _runs()
    df = spark.createDataFrame(runs, "job_id STRING, started_at TIMESTAMP, completed_at TIMESTAMP, status STRING, error_code STRING")
    found = {(r.job_id, r.other_job_id): tuple(r)[2:] for r in contention.lock_contention_pairs(df).collect()}
    assert found == _expected(runs)


def test_usual_meetings_are_counted_for_contending_pairs_only(spark):
    spans = spark.range(9).selectExpr("id AS job_id", "1L AS since", "2L AS until", "0L AS quarter")
    periods = contention.busy_periods(spans).selectExpr("*", "CAST(NULL AS BIGINT) AS before")
    pairs = spark.createDataFrame([(1, 2), (5, 3), (4, 4)], "job_id BIGINT, other_job_id BIGINT")
    met = contention._usual_meetings(spans, periods, pairs).collect()
    assert sorted(map(tuple, met)) == [(1, 2, 1), (5, 3, 1)]
