"""Small hand-built inputs for tests, in the raw input schemas.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runwatch import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def catalog(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.JOB_CATALOG)


def run_log(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Run-log rows from dicts; missing columns are NULL, ``attempt`` defaults to 1."""
    names = schemas.RUN_LOG.fieldNames()
    full = []
    for r in rows:
        r = {"attempt": 1, **r}
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schemas.RUN_LOG)


def golden_catalog(spark: SparkSession) -> DataFrame:
    """Three jobs with runs at, over and far over their SLA, and one that never runs."""
    u = ts("2023-12-01 00:00:00")
    return catalog(
        spark,
        [
            ("job_a", "Job A", "domain-1", "team-1", 20, "0 0 * * *", "high", u),
            ("job_b", "Job B", "domain-1", "team-2", 30, "0 0 * * *", "low", u),
            ("job_c", "Job C", "domain-2", "team-1", 15, "0 0 * * *", "critical", u),
            ("job_d", "Job D", "domain-2", "team-2", 60, "0 0 * * *", "low", u),
        ],
    )


def _run(job, date, start, status, dur, read, written, code, msg):
    start_ts = ts(start)
    return {
        "job_id": job,
        "business_date": d(date),
        "started_at": start_ts,
        "status": status,
        "duration_seconds": dur,
        "rows_read": read,
        "rows_written": written,
        "error_code": code,
        "error_message": msg,
        "logged_at": start_ts + dt.timedelta(seconds=dur + 5),
    }


def golden_run_log(spark: SparkSession) -> DataFrame:
    """Eleven runs covering the SLA boundary, CSV quoting, unknown and NULL codes and a third status."""
    return run_log(
        spark,
        [
            _run("job_a", "2024-01-01", "2024-01-01 01:00:00", "SUCCESS", 1200, 1000, 950, None, None),
            _run("job_b", "2024-01-01", "2024-01-01 03:00:00", "SUCCESS", 2401, 2000, 1949, None, None),
            _run("job_c", "2024-01-01", "2024-01-01 04:45:00", "FAILED", 901, 500, 0, "SRC_TIMEOUT", "timeout"),
            _run("job_a", "2024-01-02", "2024-01-02 01:00:00", "FAILED", 300, 1000, 0, "SRC_TIMEOUT", 'no reply, "db1"'),
            _run("job_b", "2024-01-02", "2024-01-02 03:00:00", "FAILED", 600, 2000, 0, "UNMAPPED", "unknown"),
            _run("job_c", "2024-01-02", "2024-01-02 04:45:00", "FAILED", 100, 500, 0, "SRC_TIMEOUT", "timeout"),
            _run("job_a", "2024-01-04", "2024-01-04 01:00:00", "FAILED", 200, 1000, 0, None, None),
            _run("job_b", "2024-01-04", "2024-01-04 03:00:00", "FAILED", 700, 2000, 0, "UNMAPPED", "unknown"),
            _run("job_c", "2024-01-04", "2024-01-04 04:45:00", "SKIPPED", 0, 0, 0, "TARGET_LOCK", "locked"),
            _run("job_a", "2024-01-05", "2024-01-05 01:00:00", "FAILED", 60, 1000, 0, "TARGET_LOCK", "locked"),
            _run("job_b", "2024-01-05", "2024-01-06 00:10:00", "FAILED", 61, 2000, 0, None, None),
        ],
    )


def playbook(spark: SparkSession) -> DataFrame:
    rows = [(code, f"advice for {code}") for code in ("SRC_TIMEOUT", "TARGET_LOCK")]
    return spark.createDataFrame(rows, schemas.ERROR_PLAYBOOK)


def rules(spark: SparkSession) -> DataFrame:
    rows = [
        ("primary_key_not_null", 0),
        ("primary_key_unique", 0),
        ("accepted_status_values", 0),
        ("source_to_target_row_count", 50),
        ("foreign_key_relationships", 0),
    ]
    return spark.createDataFrame(rows, schemas.CHECK_RULES)
