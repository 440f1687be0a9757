"""Reports keep every row that counts: whole messages, distinct reports, all dates, all jobs.  All rows are made up."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from runwatch import schemas
from runwatch.operators import incidents, learning, quality, runs, statistics
from runwatch.streaming import runs as stream
from tests import builders as b


def _run(n, date, **values):
    started = b.ts(f"{date} 01:00:00")
    row = {"run_id": f"r{n}", "job_id": "job_a", "business_date": b.d(date), "started_at": started, "status": "FAILED",
           "duration_seconds": 1300, "rows_read": 1, "rows_written": 1, "logged_at": started + dt.timedelta(hours=1)}
    return row | values


def test_signatures_use_the_whole_message(spark):
    log = b.run_log(spark, [_run(i, "2024-01-01", error_message=f"Load {i} failed\nCaused by: {c}") for i, c in enumerate(("timeout", "lock"))])
    assert learning.error_message_clusters(runs.run_log_ingest(log)).count() == 2


def test_reports_that_differ_in_where_a_value_stands_count_twice(spark):
    log = b.run_log(spark, [_run(1, "2024-01-01", error_code="x"), _run(1, "2024-01-01", error_message="x"), _run(1, "2024-01-01", error_code="x")])
    assert runs.late_run_reports(log).first().final_reports == 2


def test_windows_end_on_every_date_with_failures(spark):
    log = b.run_log(spark, [_run(1, "2024-01-01", error_code="A"), _run(2, "2024-01-01", error_code="A"), _run(3, "2024-01-03", error_code="B")])
    found = incidents.windowed_incident_patterns(runs.run_log_ingest(log), b.playbook(spark)).collect()
    assert {(r.business_date.day, r.error_code, r.occurrences) for r in found} == {(1, "A", 2), (3, "A", 2)}


def test_jobs_with_few_runs_are_compared(spark):
    log = b.run_log(spark, [_run(1, "2024-01-01", status="SUCCESS"), _run(2, "2024-01-20", status="SUCCESS", duration_seconds=9000)])
    assert [r.regressed for r in statistics.job_runtime_regression(runs.run_log_ingest(log)).collect()] == [True]


def test_unknown_rule_fails(spark):
    rules = spark.createDataFrame([("no_such_check", 0)], schemas.CHECK_RULES)
    empty = [spark.createDataFrame([], s) for s in (schemas.BOOKING_EXTRACT, schemas.BOOKING_LOADS, schemas.PROVIDER_REGISTRY)]
    with pytest.raises(Exception, match="no such load check: no_such_check"):
        quality.run_measurements(runs.run_log_ingest(b.golden_run_log(spark)), *empty, rules).collect()


def test_one_alert_for_a_run_reported_under_two_dates(spark, scratch):
    from runwatch.operators import catalog

    jobs = catalog.job_catalog_load(b.golden_catalog(spark))
    for n, batch in enumerate([[("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-01", 2)], [("2024-01-03", 1)]]):
        log = b.run_log(spark, [_run(run, date) for date, run in batch])
        for name, candidates, schema in (
            ("sla", stream._sla_alert_candidates(log, jobs), stream.ALERT_SCHEMA),
            ("critical", stream._critical_candidates(log, jobs), stream.CRITICAL_SCHEMA),
        ):
            stream._append_alerts(spark, candidates, f"{scratch}/{name}", schema)
            assert sorted(r.run_id for r in stream.read_alerts(spark, f"{scratch}/{name}", schema).collect()) == ["r1", "r2"]


def test_incidents_end_after_more_than_the_gap(spark):
    starts = ["00:29:59", "00:59:59", "01:29:59", "02:00:00", "02:00:00"]
    log = b.run_log(
        spark,
        [
            {"run_id": f"r{i}", "job_id": f"job_{i % 2}", "business_date": b.d("2024-01-01"),
             "started_at": b.ts(f"2024-01-01 {start}"), "status": "FAILED", "duration_seconds": 1, "rows_read": 0,
             "rows_written": 0, "error_code": "CODE", "logged_at": b.ts("2024-01-02 00:00:00")}
            for i, start in enumerate(starts)
        ],
    )
    found = incidents.incident_episodes(runs.run_log_ingest(log), b.playbook(spark)).collect()
    assert sorted((r.first_run_id, r.failed_runs, r.affected_jobs) for r in found) == [("r0", 3, 2), ("r3", 2, 2)]
