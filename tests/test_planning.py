"""Loops among job dependencies, and the orders of work that follow from them."""

from __future__ import annotations

import random

import pytest

from runwatch import schemas
from runwatch.operators import catalog, planning, runs
from runwatch.operators.loops import loop_groups
from tests import builders as b


def _groups(edges):
    """Groups by comparing what each job leads to."""
    leads = {up: {d for u, d in edges if u == up} for up, _ in edges}
    while True:
        further = {up: found.union(*(leads.get(d, set()) for d in found)) for up, found in leads.items()}
        if further == leads:
            break
        leads = further
    return {job: min(o for o in found if job in leads.get(o, ())) for job, found in leads.items() if job in found}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_loop_groups_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [(f"j{rng.randrange(14):02d}", f"j{rng.randrange(14):02d}") for _ in range(20)]
    found = {r.job_id: r.group for r in loop_groups(spark.createDataFrame(edges, "up string, down string")).collect()}
    assert found == _groups(edges)


def test_loop_groups_without_loops(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), (None, "a"), ("c", None)]
    assert loop_groups(spark.createDataFrame(edges, "up string, down string")).count() == 0
    assert loop_groups(spark.createDataFrame([], "up string, down string")).count() == 0


def _inputs(spark, log, edges):
    since = b.ts("2023-01-01 00:00:00")
    jobs = catalog.job_catalog_load(b.catalog(spark, [(j, "n", "d", "t", 10, "0 0 * * *", "low", since) for j in "abcdefg"]))
    links = spark.createDataFrame([(*e, None) for e in edges], schemas.JOB_DEPENDENCIES)
    return runs.run_log_ingest(b.run_log(spark, log)), jobs, links


def _run(job, status, start="2024-01-02 01:00:00", seconds=60):
    start = b.ts(start)
    return {"run_id": f"{job}-{start}-{status}", "job_id": job, "business_date": start.date(), "started_at": start,
            "status": status, "duration_seconds": seconds, "rows_read": 0, "rows_written": 0, "logged_at": start}


def test_recovery_waves_follow_the_longest_way_and_loops_share_one(spark):
    # Job a fails; c and d wait for each other; e also waits directly for a.  Job x is not in the catalog.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e"), ("a", "e"), ("f", "a"), ("a", "x")]
    log = [_run("a", "FAILED"), _run("d", "SUCCESS"), _run("f", "FAILED"), _run("f", "SUCCESS", "2024-01-02 02:00:00"),
           _run("g", "FAILED", "2024-01-03 01:00:00")]
    found = planning.recovery_plan(*_inputs(spark, log, edges)).collect()
    assert {(r.business_date.day, r.job_id): tuple(r)[2:] for r in found} == {
        (2, "a"): (True, False, 1), (2, "b"): (False, False, 2), (2, "c"): (False, True, 3), (2, "d"): (False, True, 3),
        (2, "e"): (False, False, 4), (3, "g"): (True, False, 1),
    }
    assert len(found) == 6


def test_nothing_to_recover(spark):
    assert planning.recovery_plan(*_inputs(spark, [], [])).count() == 0


def test_jobs_wait_for_their_latest_input_and_loops_are_reported(spark):
    log = [_run(j, "SUCCESS", f"2024-01-02 0{hour}:00:00", 3600) for j, hour in zip("abcde", (1, 1, 4, 2, 3))]
    edges = [("a", "c"), ("b", "c"), ("c", "d"), ("e", "e"), ("e", "d"), ("f", "a")]
    aligned, looped = planning.job_schedule_alignment(*_inputs(spark, log, edges))
    assert {tuple(r) for r in aligned.collect()} == {
        ("a", 3600, 3600, 3600, None, 0), ("b", 3600, 3600, 3600, None, 0),
        ("c", 14400, 3600, 7200, "a", 7200), ("d", 7200, 3600, 10800, "c", -3600),
    }
    assert [tuple(r) for r in looped.collect()] == [("e", "e", "dependency_loop")]
