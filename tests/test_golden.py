"""Hand-built edge cases: SLA and threshold boundaries, statuses, codes and rounding."""

from __future__ import annotations

import datetime as dt


from runwatch import schemas
from runwatch.functions import ratio_half_up
from runwatch.operators import catalog, health, incidents, quality, reports, runs
from tests import builders as b


def _runs(spark):
    return runs.run_log_ingest(b.golden_run_log(spark))


def _jobs(spark):
    return catalog.job_catalog_load(b.golden_catalog(spark))


def test_derived_run_ids_and_end_times(spark):
    r = {x.run_id: x for x in _runs(spark).collect()}
    assert len(r) == 11
    assert "20240101_job_a" in r and "20240105_job_b" in r
    assert r["20240105_job_b"].completed_at == dt.datetime(2024, 1, 6, 0, 11, 1)


def test_daily_mart(spark):
    mart = health.daily_job_health(_runs(spark), _jobs(spark))
    got = [tuple(r) for r in reports.daily_reliability_trend(mart).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 3, 2, 1, 2, 66.67, 1500.67, 2899),
        (dt.date(2024, 1, 2), 3, 0, 3, 0, 0.0, 333.33, 0),
        (dt.date(2024, 1, 4), 3, 0, 2, 0, 0.0, 300.0, 0),
        (dt.date(2024, 1, 5), 2, 0, 2, 0, 0.0, 60.5, 0),
    ]


def test_run_summary_and_breaches(spark):
    s = health.run_summary(_runs(spark)).first()
    assert tuple(s) == (11, 2, 8, 18.18)
    assert health.sla_breach_count(_runs(spark), _jobs(spark)).first()[0] == 2


def test_incident_patterns_and_fallback_advice(spark):
    p = incidents.incident_patterns(_runs(spark), b.playbook(spark))
    got = {r.error_code: r for r in p.collect()}
    assert set(got) == {"SRC_TIMEOUT", "UNMAPPED"}
    assert (got["SRC_TIMEOUT"].occurrences, got["SRC_TIMEOUT"].affected_jobs) == (3, 2)
    assert got["SRC_TIMEOUT"].first_seen == dt.datetime(2024, 1, 1, 4, 45)
    assert (got["UNMAPPED"].occurrences, got["UNMAPPED"].affected_jobs) == (2, 1)
    assert got["UNMAPPED"].recommendation == "Review job logs and upstream dependencies."


def test_gate_and_ledger(spark):
    r = _runs(spark)
    empty_loads = spark.createDataFrame([], schemas.BOOKING_LOADS)
    empty_extract = spark.createDataFrame([], schemas.BOOKING_EXTRACT)
    registry = spark.createDataFrame([], schemas.PROVIDER_REGISTRY)
    gate = quality.completion_gate(r)
    assert gate.count() == 8
    ledger = quality.quality_ledger(r, empty_extract, empty_loads, registry, b.rules(spark))
    assert ledger.count() == 8 + 3 * 5
    assert health.quality_failure_count(ledger).first()[0] == 8


def test_failed_critical_jobs_order(spark):
    got = [(r.business_date.day, r.job_name) for r in reports.failed_critical_jobs(_runs(spark), _jobs(spark)).collect()]
    assert got == [(5, "Job A"), (4, "Job A"), (2, "Job C"), (2, "Job A"), (1, "Job C")]


def test_top_incidents_ties_break_by_code(spark):
    rows = [(c, n, 1, None, None, "x") for c, n in [("B", 5), ("A", 5), ("D", 5), ("C", 5), ("E", 9)]]
    patterns = spark.createDataFrame(rows, schemas.INCIDENT_PATTERNS)
    got = [(r.rank, r.error_code) for r in incidents.top_incidents(patterns, 3).collect()]
    assert got == [(1, "E"), (2, "A"), (3, "B")]


def test_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (0, 0), (5, 8)], "n LONG, d LONG")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    assert got == [1.01, 0.33, 0.67, None, 0.63]


def test_catalog_load_keeps_newest_complete_revision(spark):
    old, new = b.ts("2024-01-01 00:00:00"), b.ts("2024-02-01 00:00:00")
    feed = b.catalog(
        spark,
        [
            ("j1", "One", " Booking", "t", 10, "* * * * *", "HIGH ", old),
            ("j1", "One v2", "booking ", "t", 20, "* * * * *", " Critical", new),
            ("j1", "One v2", "booking ", "t", 20, "* * * * *", " Critical", new),
            ("j2", "Two", "quality", "t", 10, "* * * * *", "medium", old),
            ("j2", "Two v2", "quality", None, 10, "* * * * *", "medium", new),
        ],
    )
    jobs = {r.job_id: r for r in catalog.job_catalog_load(feed).collect()}
    assert set(jobs) == {"j1"}
    assert (jobs["j1"].job_name, jobs["j1"].criticality, jobs["j1"].domain) == ("One v2", "critical", "booking")
    rejected = catalog.job_catalog_rejects(feed).collect()
    assert [(r.job_id, r.missing_columns) for r in rejected] == [("j2", "owner_team")]


def test_status_and_end_derivation_and_quarantine(spark):
    t0 = b.ts("2024-03-01 10:00:00")
    log = b.run_log(
        spark,
        [
            # A RUNNING report superseded by a later final report without status: failed flag decides.
            {"run_id": "r1", "job_id": "j", "business_date": b.d("2024-03-01"), "started_at": t0, "status": "RUNNING",
             "rows_read": 5, "logged_at": t0},
            {"run_id": "r1", "job_id": "j", "business_date": b.d("2024-03-01"), "started_at": t0, "failed": True,
             "duration_seconds": 30, "rows_read": 5, "rows_written": 0, "logged_at": t0 + dt.timedelta(minutes=5)},
            # Latest report still running: quarantined as unfinished.
            {"run_id": "r2", "job_id": "j", "business_date": b.d("2024-03-01"), "started_at": t0, "status": "RUNNING",
             "rows_read": 5, "logged_at": t0},
            # No key and no job: missing_key, twice as an exact repeat (listed once).
            {"business_date": b.d("2024-03-01"), "started_at": t0, "status": "SUCCESS", "rows_read": 1, "logged_at": t0},
            {"business_date": b.d("2024-03-01"), "started_at": t0, "status": "SUCCESS", "rows_read": 1, "logged_at": t0},
            # Missing rows_written: missing_value.
            {"run_id": "r3", "job_id": "j", "business_date": b.d("2024-03-01"), "started_at": t0, "status": " FAILED",
             "duration_seconds": 3, "rows_read": 1, "logged_at": t0},
        ],
    )
    out = {r.run_id: r for r in runs.run_log_ingest(log).collect()}
    assert set(out) == {"r1"}
    assert out["r1"].status == "FAILED"
    assert out["r1"].completed_at == t0 + dt.timedelta(seconds=30)
    q = sorted((r.run_id or "", r.reason) for r in runs.run_log_quarantine(log).collect())
    assert q == [("", "missing_key"), ("r2", "unfinished"), ("r3", "missing_value")]
