"""Overdue-run alerts over made-up reports that arrive in several deliveries."""

from __future__ import annotations

from runwatch.operators import catalog
from runwatch.streaming import overdue
from runwatch.streaming.runs import read_run_report_stream
from tests import builders as b


def _report(run, job, status, logged, started="01:00:00"):
    return {"run_id": run, "job_id": job, "business_date": b.d("2024-01-02"), "status": status,
            "started_at": b.ts(f"2024-01-02 {started}"), "logged_at": b.ts(f"2024-01-02 {logged}")}


def test_each_overdue_run_is_alerted_once_across_restarts(spark, scratch):
    # job_a may run for 20 minutes, so its runs are overdue at 01:20:00.
    deliveries = [
        [
            _report("hung", "job_a", "RUNNING", "01:00:01"),
            _report("in_time", "job_a", "RUNNING", "01:00:01"),
            _report("late", "job_a", "RUNNING", "01:00:01"),
            _report("reopened", "job_a", None, "01:00:01"),
            _report("unknown_job", "job_x", "RUNNING", "01:00:01"),
            _report("same_instant", "job_a", "RUNNING", "01:10:00"),
        ],
        [
            _report("same_instant", "job_a", "FAILED", "01:10:00"),
            _report("reopened", "job_a", "RUNNING", "01:15:00"),
            _report("in_time", "job_a", "SUCCESS", "01:20:00"),
            _report("late", "job_a", "SUCCESS", "01:20:01"),
            _report("logged_late", "job_a", "RUNNING", "02:00:00"),
        ],
        [_report("hung", "job_a", "RUNNING", "03:00:00"), _report("last", "job_a", "RUNNING", "03:20:00", "03:00:00"),
         _report("too_new", "job_a", "RUNNING", "03:20:00", "03:00:01")],
    ]
    jobs = catalog.job_catalog_load(b.golden_catalog(spark))
    seen = []
    for rows in [*deliveries, []]:
        if rows:
            b.run_log(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        reports = read_run_report_stream(spark, f"{scratch}/incoming")
        overdue.start_overdue_run_stream(reports, jobs, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
        seen.append(sorted(r.run_id for r in overdue.read_overdue_alerts(spark, f"{scratch}/alerts").collect()))
    assert seen[0] == []
    assert seen[1] == ["hung", "late", "logged_late"]
    assert seen[2] == seen[3] == ["hung", "last", "late", "logged_late"]
    at = {r.run_id: r.alert_at for r in overdue.read_overdue_alerts(spark, f"{scratch}/alerts").collect()}
    assert at["hung"] == b.ts("2024-01-02 01:20:00") and at["logged_late"] == b.ts("2024-01-02 02:00:00")


def test_a_report_that_arrives_late_still_opens_its_run(spark, scratch):
    jobs = catalog.job_catalog_load(b.golden_catalog(spark))
    for rows in ([_report("newest", "job_a", "SUCCESS", "02:00:00")], [_report("late", "job_a", "RUNNING", "01:00:01")]):
        b.run_log(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/incoming")
        reports = read_run_report_stream(spark, f"{scratch}/incoming")
        overdue.start_overdue_run_stream(reports, jobs, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    b.run_log(spark, [_report("later", "job_a", "SUCCESS", "03:00:00")]).write.mode("append").parquet(f"{scratch}/incoming")
    reports = read_run_report_stream(spark, f"{scratch}/incoming")
    overdue.start_overdue_run_stream(reports, jobs, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    assert [r.run_id for r in overdue.read_overdue_alerts(spark, f"{scratch}/alerts").collect()] == ["late"]
