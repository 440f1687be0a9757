"""Ordered operational reports over the monitoring tables.

Each report is a projection, filter and join followed by one global sort;
ties are broken by the table's primary key so the order is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions import CHECK_FAIL, RUN_FAILED

CRITICAL_LEVELS = ("high", "critical")


def daily_reliability_trend(mart: DataFrame) -> DataFrame:
    """The daily job-health mart, oldest business date first."""
    return mart.select(*schemas.MART_DAILY_JOB_HEALTH.fieldNames()).orderBy("business_date")


def failed_critical_jobs(runs: DataFrame, jobs: DataFrame, levels: tuple[str, ...] = CRITICAL_LEVELS) -> DataFrame:
    """Failed runs of high and critical jobs, newest business date first, then criticality as text, then run."""
    critical = jobs.where(F.col("criticality").isin(list(levels))).select(
        "job_id", "job_name", "domain", "criticality"
    )
    failed = runs.where(F.col("status") == RUN_FAILED)
    return (
        failed.join(critical, "job_id")
        .select(
            "run_id",
            "business_date",
            "job_name",
            "domain",
            "criticality",
            "error_code",
            "error_message",
            "duration_seconds",
        )
        .orderBy(F.desc("business_date"), F.asc("criticality"), F.asc("run_id"))
    )


def failed_quality_checks(checks: DataFrame, runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Failed checks with their run's business date and job name, newest check first.

    The failed checks are few, so the filter runs before the join to runs; the
    catalog joins last.
    """
    failed = checks.where(F.col("status") == CHECK_FAIL)
    return (
        failed.join(runs.select("run_id", "job_id", "business_date"), "run_id")
        .join(jobs.select("job_id", "job_name"), "job_id")
        .select(
            "check_id",
            "checked_at",
            "business_date",
            "job_name",
            "check_name",
            "failed_records",
            "threshold_failed_records",
        )
        .orderBy(F.desc("checked_at"), F.asc("check_id"))
    )
