"""Schedules against a minute-by-minute reading of them, and dates with missing runs."""

from __future__ import annotations

import datetime as dt

import pytest

from runwatch.operators import catalog, runs, schedules
from tests import builders as b

READABLE = {
    "*/5 * * * *": (lambda t: t.minute % 5 == 0),
    "0 4 * * *": (lambda t: (t.hour, t.minute) == (4, 0)),
    "1-10/3,30 0,12 * * *": (lambda t: t.minute in (1, 4, 7, 10, 30) and t.hour in (0, 12)),
    " 0\t6  * 2-3 * ": (lambda t: (t.hour, t.minute) == (6, 0) and t.month in (2, 3)),
    "0 0 * * 7": (lambda t: (t.hour, t.minute) == (0, 0) and t.isoweekday() == 7),
    "0 0 * * 5-7": (lambda t: (t.hour, t.minute) == (0, 0) and t.isoweekday() in (5, 6, 7)),
    "0 0 1,15 * 0": (lambda t: (t.hour, t.minute) == (0, 0) and (t.day in (1, 15) or t.isoweekday() == 7)),
    "0 0 31 * *": (lambda t: (t.hour, t.minute) == (0, 0) and t.day == 31),
}
UNREADABLE = [
    "", "0 0 * *", "0 0 * * * *", "60 0 * * *", "0 24 * * *", "0 0 0 * *", "0 0 * 13 *", "0 0 * * 8", "5-1 0 * * *",
    "*/0 0 * * *", "5/2 0 * * *", "1,,2 0 * * *", "*5 0 * * *", "@daily", "0 0 * * MON", "99999999999 0 * * *", "-1 0 * * *",
]


def _jobs(spark, lines):
    since = b.ts("2023-01-01 00:00:00")
    return b.catalog(spark, [(f"job_{i}", "n", "d", "t", 10, line, "low", since) for i, line in enumerate(lines)])


def _run(job, day, hour=0):
    start = dt.datetime.combine(day, dt.time(hour))
    return {"run_id": f"{job}-{start}", "job_id": job, "business_date": day, "started_at": start, "status": "SKIPPED",
            "duration_seconds": 1, "rows_read": 0, "rows_written": 0, "logged_at": start}


def test_scheduled_runs_match_a_reading_by_minute(spark):
    feed = _jobs(spark, READABLE)
    first, last = b.d("2024-01-25"), b.d("2024-03-05")
    log = b.run_log(spark, [_run("other", first), _run("other", last), _run("job_0", last)])
    got = schedules.missed_scheduled_runs(runs.run_log_ingest(log), catalog.job_catalog_load(feed), feed).collect()
    expected = set()
    for i, matches in enumerate(READABLE.values()):
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            midnight = dt.datetime.combine(day, dt.time())
            due = sum(matches(midnight + dt.timedelta(minutes=m)) for m in range(1440))
            ran = int(i == 0 and day == last)
            if due > ran:
                expected.add((f"job_{i}", day, due, ran, due - ran))
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unreadable_schedules_are_set_aside(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        jobs = _jobs(spark, [*UNREADABLE, *READABLE])
        rejected = {r.schedule_cron for r in schedules.unreadable_schedules(jobs).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rejected == set(UNREADABLE)


def test_a_job_owes_no_runs_before_its_first_revision_and_none_without_a_run_log(spark):
    feed = b.catalog(spark, [("job_a", "n", "d", "t", 10, "0 0 * * *", "low", b.ts("2024-01-03 10:00:00"))])
    jobs = catalog.job_catalog_load(feed)
    log = b.run_log(spark, [_run("other", b.d("2024-01-01")), _run("other", b.d("2024-01-04"))])
    missed = schedules.missed_scheduled_runs(runs.run_log_ingest(log), jobs, feed)
    assert sorted(r.business_date.day for r in missed.collect()) == [3, 4]
    early = runs.run_log_ingest(log.where("business_date < '2024-01-02'"))
    assert schedules.missed_scheduled_runs(early, jobs, feed).isEmpty()
    assert schedules.missed_scheduled_runs(runs.run_log_ingest(b.run_log(spark, [])), jobs, feed).isEmpty()
