"""Streaming jobs over made-up report files delivered in parts, against the batch operators."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.operators import catalog, runs
from runwatch.streaming import loads as load_stream
from runwatch.streaming import runs as stream
from tests import builders as b


def _log_with_reports(spark):
    # Made-up log: the golden runs, each preceded by a RUNNING report, plus a late correction.
    final = b.golden_run_log(spark)
    running = final.select(
        *[
            F.lit("RUNNING").alias(c) if c == "status"
            else F.lit(None).cast("long").alias(c) if c in ("duration_seconds", "rows_written")
            else (F.col("started_at") + F.expr("INTERVAL 1 SECOND")).alias(c) if c == "logged_at"
            else F.col(c)
            for c in final.columns
        ]
    )
    late = b.run_log(
        spark,
        [
            {"job_id": "job_c", "business_date": b.d("2024-01-04"), "started_at": b.ts("2024-01-04 04:45:00"),
             "status": "FAILED", "duration_seconds": 3000, "rows_read": 0, "rows_written": 0,
             "error_code": "UNMAPPED", "error_message": "late fix", "logged_at": b.ts("2024-01-20 00:00:00")},
            # A run whose later report moves it to another business date.
            {"run_id": "moved", "job_id": "job_a", "business_date": b.d("2024-01-02"),
             "started_at": b.ts("2024-01-02 09:00:00"), "status": "SUCCESS", "duration_seconds": 10,
             "rows_read": 1, "rows_written": 1, "logged_at": b.ts("2024-01-02 09:00:10")},
            {"run_id": "moved", "job_id": "job_a", "business_date": b.d("2024-01-05"),
             "started_at": b.ts("2024-01-02 09:00:00"), "status": "SUCCESS", "duration_seconds": 10,
             "rows_read": 1, "rows_written": 1, "logged_at": b.ts("2024-01-19 00:00:00")},
        ],
    )
    return running.unionByName(final).unionByName(late)


def _deliver(spark, log, folder, parts):
    days = sorted({r[0] for r in log.select(F.to_date("logged_at")).collect()})
    size = -(-len(days) // parts)
    for n in range(parts):
        chunk = days[n * size : (n + 1) * size]
        if chunk:
            yield log.where(F.to_date("logged_at").isin(chunk))


def test_restart_replays_nothing_twice(spark, scratch):
    log = _log_with_reports(spark)
    jobs = catalog.job_catalog_load(b.golden_catalog(spark))
    tables = stream.RunStreamTables(f"{scratch}/tables")
    source = f"{scratch}/incoming"
    log.write.parquet(source)
    for _ in range(2):
        q = stream.start_run_log_stream(
            stream.read_run_report_stream(spark, source), tables, f"{scratch}/checkpoint", jobs=jobs,
            maintain=("sla_alerts",),
        )
        q.awaitTermination()
    alerts = stream.read_alerts(spark, tables.sla_alerts, stream.ALERT_SCHEMA)
    assert alerts.count() == alerts.select("run_id").distinct().count() == 3
    assert dt.date(2024, 1, 4) in {r.business_date for r in alerts.collect()}


def _moved_run_reports(spark):
    # Made-up reports: a run that a later report moves to another date, one without a date, one without a key.
    at = b.ts("2024-01-02 09:00:00")
    run = {"run_id": "moved", "job_id": "job_a", "business_date": b.d("2024-01-02"), "started_at": at,
           "status": "FAILED", "error_code": "SRC_TIMEOUT", "duration_seconds": 10, "rows_read": 1, "rows_written": 1,
           "logged_at": at}
    undated = run | {"run_id": "undated", "business_date": None}
    unkeyed = run | {"run_id": None, "job_id": None, "business_date": b.d("2024-01-03")}
    later = run | {"business_date": b.d("2024-01-05"), "logged_at": b.ts("2024-01-06 09:00:00")}
    return b.run_log(spark, [run, undated, unkeyed]), b.run_log(spark, [later])


def _run_stream(spark, scratch, reports=None, maintain=("hourly",), jobs=None):
    if reports is not None:
        reports.write.mode("append").parquet(f"{scratch}/incoming")
    tables = stream.RunStreamTables(f"{scratch}/tables")
    stream.start_run_log_stream(
        stream.read_run_report_stream(spark, f"{scratch}/incoming"), tables, f"{scratch}/checkpoint", jobs=jobs, maintain=maintain
    ).awaitTermination()
    return tables


def test_replay_after_the_merge_renews_the_date_that_a_run_left(spark, scratch, monkeypatch):
    first, later = _moved_run_reports(spark)
    _run_stream(spark, scratch, first)

    def stopped(*_):
        raise RuntimeError("stopped between the merge and the derived tables")

    with monkeypatch.context() as patched:
        patched.setattr(stream, "_overwrite_dates", stopped)
        with pytest.raises(StreamingQueryException):
            _run_stream(spark, scratch, later)
    tables = _run_stream(spark, scratch)
    assert [r.runs for r in stream.read_stream_hourly(spark, tables).collect()] == [1]


def test_load_verdicts_wait_for_the_runs_completion(spark, scratch):
    at = b.ts("2024-01-02 10:00:00")

    def deliver(loads, extract, reports):
        arriving = {
            "loads": (schemas.BOOKING_LOADS, [(run, n, 1, "CONFIRMED", 1.0, "EUR", at, at) for run, n in loads]),
            "extract": (schemas.BOOKING_EXTRACT, [(run, n, 1, "direct-web", at) for run, n in extract]),
        }
        for name, (schema, rows) in arriving.items():
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{name}")
        log = b.run_log(spark, [{"run_id": run, "status": status, "logged_at": at} for run, status in reports])
        log.write.mode("append").parquet(f"{scratch}/reports")
        rows = load_stream.read_load_streams(spark, f"{scratch}/loads", f"{scratch}/extract", f"{scratch}/reports")
        load_stream.start_load_check_stream(
            rows, registry, tables, f"{scratch}/checkpoint", sum_every=1
        ).awaitTermination()
        return verdicts()

    def verdicts(**options):
        found = load_stream.read_load_verdicts(spark, tables, b.rules(spark), **options).collect()
        return {(r.run_id, r.check_name): r.failed_records for r in found}

    registry = spark.createDataFrame([(1, "p", "DE", True, at)], schemas.PROVIDER_REGISTRY)
    tables = load_stream.LoadCheckTables(f"{scratch}/tables")
    assert deliver([("a", 1), ("a", 1), ("b", 1)], [("a", 1), ("a", 2)], [("a", "RUNNING")]) == {}
    first = deliver([], [], [("a", None), ("without_rows", "SUCCESS")])
    assert len(first) == 5 and first["a", "primary_key_unique"] == 1 and first["a", "source_to_target_row_count"] == 0
    later = deliver([("a", 1), ("a", 3), ("a", 4)], [("c", 1)], [])
    assert len(later) == 5 and later["a", "primary_key_unique"] == 2 and later["a", "source_to_target_row_count"] == 3
    ended = verdicts(ended=True)
    assert {run for run, _ in ended} == {"a", "b", "c"} and ended["c", "source_to_target_row_count"] == 1
