"""Edge variants: empty inputs, orphan runs, duplicate job ids, same-day retries, audited publishing."""

from __future__ import annotations

import os

import pytest

from runwatch import schemas
from runwatch.operators import catalog, health, quality, runs
from tests import builders as b


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_empty_inputs(spark):
    r = runs.run_log_ingest(_empty(spark, schemas.RUN_LOG))
    jobs = catalog.job_catalog_load(_empty(spark, schemas.JOB_CATALOG))
    checks = _empty(spark, schemas.DATA_QUALITY_CHECKS)
    assert tuple(health.run_summary(r).first()) == (0, 0, 0, None)
    assert tuple(health.monitoring_summary(r, jobs, checks).first()) == (0, None, 0, 0, 0)
    assert health.daily_job_health(r, jobs).count() == 0
    assert health.sla_breach_count(r, jobs).first()[0] == 0
    assert health.quality_failure_count(checks).first()[0] == 0


def _tables(spark, runs_df, jobs_df):
    empty_extract = _empty(spark, schemas.BOOKING_EXTRACT)
    empty_loads = _empty(spark, schemas.BOOKING_LOADS)
    registry = _empty(spark, schemas.PROVIDER_REGISTRY)
    checks = quality.quality_ledger(runs_df, empty_extract, empty_loads, registry, b.rules(spark))
    from runwatch.operators import incidents

    return {
        "batch_jobs": jobs_df,
        "batch_runs": runs_df,
        "data_quality_checks": checks,
        "incident_patterns": incidents.incident_patterns(runs_df, b.playbook(spark)),
        "mart_daily_job_health": health.daily_job_health(runs_df, jobs_df),
    }


def _violations(df):
    return {(r.table_name, r.constraint_name): r.failed_records for r in df.collect() if r.failed_records}


def test_same_day_retry_collides_on_derived_key(spark):
    t0 = b.ts("2024-01-01 01:00:00")
    log = b.run_log(
        spark,
        [
            {"job_id": "job_a", "business_date": b.d("2024-01-01"), "started_at": t0, "status": "FAILED",
             "duration_seconds": 10, "rows_read": 1, "rows_written": 0, "logged_at": t0},
            {"job_id": "job_a", "business_date": b.d("2024-01-01"), "started_at": b.ts("2024-01-01 02:00:00"),
             "status": "SUCCESS", "duration_seconds": 10, "rows_read": 1, "rows_written": 1,
             "logged_at": b.ts("2024-01-01 02:00:10")},
        ],
    )
    collisions = runs.run_id_collisions(log).collect()
    assert [(c.run_id, c.derived, c.distinct_starts, c.reports) for c in collisions] == [("20240101_job_a", True, 2, 2)]
    # Only the later report survives under the shared key.
    assert [r.status for r in runs.run_log_ingest(log).collect()] == ["SUCCESS"]
