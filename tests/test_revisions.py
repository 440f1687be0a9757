"""The history of the daily mart, and contention for targets, on made-up runs."""

from __future__ import annotations

import itertools

from runwatch.operators import catalog, contention, runs
from tests import builders as b


def _report(run, date, logged, status="SUCCESS", seconds=60, job="job_a"):
    return {"run_id": run, "job_id": job, "business_date": b.d(date), "started_at": b.ts("2024-01-01 01:00:00"), "status": status,
            "duration_seconds": seconds, "rows_read": 1, "rows_written": 1, "logged_at": b.ts(logged)}


def _revision(job, updated, sla=20, team="team"):
    return (job, job, "domain", team, sla, "0 0 * * *", "high", b.ts(updated))


def _inputs(spark):
    log = b.run_log(spark, [
        _report("r1", "2024-01-01", "2024-01-02 00:00:00", "RUNNING"),
        _report("r1", "2024-01-01", "2024-01-02 01:00:00", seconds=1201),
        _report("r2", "2024-01-01", "2024-01-04 01:00:00", "FAILED"),
        _report("r2", "2024-01-02", "2024-01-06 01:00:00"),  # the report is corrected to another business date
        _report("r3", "2024-01-03", "2024-01-05 01:00:00", job="job_b"),
        _report("r3", "2024-01-03", "2024-01-07 01:00:00", "RUNNING", job="job_b"),
        _report("r4", "2024-01-01", "2024-01-07 02:00:00", job="unknown"),
    ])
    feed = b.catalog(spark, [
        _revision("job_a", "2024-01-01 00:00:00"), _revision("job_b", "2024-01-01 00:00:00"),
        _revision("job_a", "2024-01-03 00:00:00", sla=30), _revision("job_a", "2024-01-05 00:00:00", sla=30, team="other"),
    ])
    return log, feed


def test_contention_compares_lock_failures_with_other_runs(spark):
    def run(i, job, start, end, code=None):
        day = "2024-01-01 "
        return (f"r{i}", job, b.ts(day + start), b.ts(day + end), "FAILED" if code else "SUCCESS", code)

    number = itertools.count()
    table = [
        *[run(next(number), "a", f"0{h}:50:00", f"0{h + 1}:10:00", "TARGET_LOCK") for h in (1, 3, 5)],
        run(next(number), "a", "07:00:00", "07:10:00", "OTHER"),
        run(next(number), "a", "08:00:00", "08:10:00"),
        run(next(number), "b", "01:00:00", "03:50:00"),  # ends as the second failure starts
        run(next(number), "b", "04:05:00", "04:06:00"),
        run(next(number), "b", "04:06:00", "04:07:00"),
        run(next(number), "b", "07:09:00", "07:30:00"),
        run(next(number), "a", "05:55:00", "05:56:00"),  # overlaps the third failure of its own job
        run(next(number), "a", "03:55:00", "03:56:00", "TARGET_LOCK"),
        run(next(number), "c", "00:00:00", "09:00:00"),
        run(next(number), "c", "06:00:00", "06:00:00"),
    ]
    df = spark.createDataFrame(
        table, "run_id string, job_id string, started_at timestamp, completed_at timestamp, status string, error_code string"
    )
    found = {(r.job_id, r.other_job_id): tuple(r)[2:] for r in contention.lock_contention_pairs(df).collect()}
    assert found == {("a", "b"): (2, 0.5, 1 / 3), ("a", "c"): (4, 1.0, 1.0), ("a", "a"): (3, 0.75, 1 / 3)}
