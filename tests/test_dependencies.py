"""Delays and blocks that travel along job dependencies."""

from __future__ import annotations

import datetime as dt

from runwatch import schemas
from runwatch.operators import catalog, dependencies, runs
from tests import builders as b

DAY = b.d("2024-01-02")


def _trace(spark, log, edges):
    since = b.ts("2023-01-01 00:00:00")
    jobs = catalog.job_catalog_load(
        b.catalog(spark, [(job, "n", "d", "t", 10, "0 0 * * *", "low", since) for job in "abcdef"])
    )
    links = spark.createDataFrame(edges, schemas.JOB_DEPENDENCIES)
    found = dependencies.downstream_delay_trace(runs.run_log_ingest(b.run_log(spark, log)), jobs, links).collect()
    assert len(found) == len({(r.job_id, r.business_date) for r in found})
    return {r.job_id: (r.blocked, r.delay_seconds, r.delayed_by) for r in found}


def _run(job, status, seconds, start="2024-01-02 01:00:00"):
    start = b.ts(start)
    return {"run_id": f"{job}-{start}-{status}", "job_id": job, "business_date": DAY, "started_at": start, "status": status,
            "duration_seconds": seconds, "rows_read": 0, "rows_written": 0, "logged_at": start + dt.timedelta(days=1)}


def test_delay_shrinks_along_a_chain_and_ends_when_absorbed(spark):
    # Job a ends 5 minutes after its limit of 10 minutes; b and c have no runs of their own.
    edges = [("a", "b", 1), ("b", "c", None), ("c", "d", 3), ("d", "e", 1), ("a", "x", 0)]
    assert _trace(spark, [_run("a", "SUCCESS", 900)], edges) == {
        "b": (False, 240, "a"), "c": (False, 240, "a"), "d": (False, 60, "a"),
    }


def test_loops_come_to_rest_and_reach_their_origin(spark):
    edges = [("a", "b", 1), ("b", "a", -5), ("b", "b", 0)]
    assert _trace(spark, [_run("a", "SUCCESS", 900)], edges) == {"b": (False, 240, "a"), "a": (False, 240, "a")}


def test_greatest_delay_wins_and_ties_go_to_the_smallest_job(spark):
    log = [_run("a", "SUCCESS", 900), _run("b", "SUCCESS", 900), _run("c", "SUCCESS", 901)]
    edges = [("b", "d", 0), ("a", "d", 0), ("d", "e", 0), ("c", "e", 1), ("c", "f", 0), ("a", "f", 0)]
    assert _trace(spark, log, edges) == {"d": (False, 300, "a"), "e": (False, 300, "a"), "f": (False, 301, "c")}


def test_failed_jobs_block_unless_a_retry_succeeded(spark):
    # Job b fails first; its retry succeeds, late against the first start.
    log = [_run("a", "FAILED", 5), _run("b", "FAILED", 5), _run("b", "SUCCESS", 60, "2024-01-02 01:20:00")]
    edges = [("a", "c", 99), ("c", "d", 99), ("b", "d", 1), ("b", "e", 0)]
    assert _trace(spark, log, edges) == {"c": (True, 0, None), "d": (True, 600, "b"), "e": (False, 660, "b")}


def test_nothing_late(spark):
    assert _trace(spark, [_run("a", "SUCCESS", 600)], [("a", "b", 0)]) == {}
    assert _trace(spark, [], []) == {}
