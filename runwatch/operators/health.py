"""SLA flags, the daily job-health mart and the reliability roll-ups built like it.

All figures follow one set of definitions: a run succeeded when its status is
exactly ``SUCCESS`` and failed when it is exactly ``FAILED`` (other statuses
count only in totals); it breached its SLA when it ran strictly longer than
``sla_minutes * 60`` seconds, whatever its status; rates and means are rounded
to two decimals with halves rounded up.

Runs are matched to jobs with a plain equi-join on ``job_id`` and no broadcast
hint: the planner broadcasts the catalog when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at runtime, falling back to a shuffle join (with skew splitting for a
busy job) when the catalog is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import (
    CHECK_FAIL,
    RUN_FAILED,
    RUN_SUCCESS,
    count_where,
    ratio_half_up,
    sla_breached,
)


def sla_flags(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs whose job is catalogued, with the job's limit and whether the run breached it."""
    return runs.join(jobs.select("job_id", "sla_minutes"), "job_id").select(
        "run_id",
        "job_id",
        "business_date",
        "status",
        "duration_seconds",
        "sla_minutes",
        sla_breached("duration_seconds", "sla_minutes").alias("sla_breached"),
    )


def _succeeded() -> Column:
    return F.col("status") == RUN_SUCCESS


def _failed() -> Column:
    return F.col("status") == RUN_FAILED


def health_measures(breach: Column | None = None) -> list[Column]:
    """The mart's measures as aggregate expressions over runs (with ``sla_breached`` if given)."""
    total = F.count(F.lit(1))
    successes = count_where(_succeeded())
    measures = [
        total.alias("total_runs"),
        successes.alias("successful_runs"),
        count_where(_failed()).alias("failed_runs"),
    ]
    if breach is not None:
        measures.append(count_where(breach).alias("sla_breaches"))
    measures += [
        ratio_half_up(successes * 100, total).alias("success_rate"),
        ratio_half_up(F.sum("duration_seconds"), F.count("duration_seconds")).alias("avg_duration_seconds"),
        F.sum("rows_written").cast("long").alias("total_rows_written"),
    ]
    return measures


def _matched_runs(runs: DataFrame, jobs: DataFrame, *attributes: str) -> DataFrame:
    return runs.join(jobs.select("job_id", "sla_minutes", *attributes), "job_id").withColumn(
        "sla_breached", sla_breached("duration_seconds", "sla_minutes")
    )


def daily_job_health(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """The ``mart_daily_job_health`` table: one row per business date with a catalogued run."""
    return _matched_runs(runs, jobs).groupBy("business_date").agg(*health_measures(F.col("sla_breached")))


def owner_team_daily_health(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """The daily mart split by the owning team of each run's job."""
    return (
        _matched_runs(runs, jobs, "owner_team")
        .groupBy("owner_team", "business_date")
        .agg(*health_measures(F.col("sla_breached")))
    )


def run_summary(runs: DataFrame) -> DataFrame:
    """Totals over all runs, without the catalog: runs, successes, failures, success rate."""
    total = F.count(F.lit(1))
    successes = count_where(_succeeded())
    return runs.agg(
        total.alias("total_runs"),
        successes.alias("successful_runs"),
        count_where(_failed()).alias("failed_runs"),
        ratio_half_up(successes * 100, total).alias("success_rate"),
    )


def sla_breach_count(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Number of catalogued runs that breached their SLA."""
    return _matched_runs(runs, jobs).agg(count_where(F.col("sla_breached")).alias("sla_breaches"))


def quality_failure_count(checks: DataFrame) -> DataFrame:
    """Number of failed quality checks, completion-gate rows included."""
    return checks.agg(count_where(F.col("status") == CHECK_FAIL).alias("quality_failures"))


def monitoring_summary(runs: DataFrame, jobs: DataFrame, checks: DataFrame) -> DataFrame:
    """The five headline figures in one row.

    Runs (with their SLA verdict from a left join, so uncatalogued runs still
    count in the totals) and checks are stacked into one narrow frame and
    reduced by a single aggregation, instead of joining three one-row results.
    """
    run_rows = runs.join(jobs.select("job_id", "sla_minutes"), "job_id", "left").select(
        F.lit(True).alias("is_run"),
        F.col("status"),
        F.coalesce(sla_breached("duration_seconds", "sla_minutes"), F.lit(False)).alias("breached"),
        F.lit(False).alias("check_failed"),
    )
    check_rows = checks.select(
        F.lit(False).alias("is_run"),
        F.lit(None).cast("string").alias("status"),
        F.lit(False).alias("breached"),
        (F.col("status") == CHECK_FAIL).alias("check_failed"),
    )
    total = count_where(F.col("is_run"))
    successes = count_where(F.col("is_run") & _succeeded())
    return run_rows.unionByName(check_rows).agg(
        total.alias("total_runs"),
        ratio_half_up(successes * 100, total).alias("success_rate"),
        count_where(F.col("is_run") & _failed()).alias("failed_runs"),
        count_where(F.col("breached")).alias("sla_breaches"),
        count_where(F.col("check_failed")).alias("quality_failures"),
    )


def job_reliability_scorecard(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per catalogued job with runs: volume, failures, breaches, success rate, mean duration, last start."""
    total = F.count(F.lit(1))
    return (
        _matched_runs(runs, jobs, "job_name", "owner_team", "criticality")
        .groupBy("job_id", "job_name", "owner_team", "criticality")
        .agg(
            total.alias("total_runs"),
            count_where(_failed()).alias("failed_runs"),
            count_where(F.col("sla_breached")).alias("sla_breaches"),
            ratio_half_up(count_where(_succeeded()) * 100, total).alias("success_rate"),
            ratio_half_up(F.sum("duration_seconds"), F.count("duration_seconds")).alias("avg_duration_seconds"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def domain_health_rollup(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs, failures and breaches per (domain, criticality), per domain and in total.

    Runs are first counted per domain and criticality, so that the ``rollup``
    multiplies a few rows only; the grouping id names the level.
    """
    level = (
        F.when(F.grouping_id() == 0, F.lit("detail"))
        .when(F.grouping_id() == 1, F.lit("domain"))
        .otherwise(F.lit("total"))
    )
    return (
        _matched_runs(runs, jobs, "domain", "criticality")
        .groupBy("domain", "criticality")
        .agg(
            F.count(F.lit(1)).alias("total_runs"),
            count_where(_failed()).alias("failed_runs"),
            count_where(F.col("sla_breached")).alias("sla_breaches"),
        )
        .rollup("domain", "criticality")
        .agg(level.alias("level"), *[F.sum(c).alias(c) for c in ("total_runs", "failed_runs", "sla_breaches")])
        .select("level", "domain", "criticality", "total_runs", "failed_runs", "sla_breaches")
    )


def job_latest_status(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each catalogued job's most recent run (greatest ``started_at``, ties by greatest ``run_id``).

    The latest run is picked by a partial-aggregated ``max`` over a struct,
    before the (small, per-job) result meets the catalog.
    """
    latest = (
        runs.groupBy("job_id")
        .agg(
            F.max(
                F.struct("started_at", "run_id", "business_date", "status", "duration_seconds", "error_code")
            ).alias("r")
        )
        .select("job_id", "r.*")
    )
    return latest.join(jobs.select("job_id", "job_name", "criticality"), "job_id").select(
        "job_id",
        "job_name",
        "criticality",
        "run_id",
        "business_date",
        "started_at",
        "status",
        "duration_seconds",
        "error_code",
    )


def jobs_without_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Catalogued jobs that never reported a run."""
    ran = runs.select("job_id").distinct()
    return jobs.join(ran, "job_id", "left_anti").select(
        "job_id", "job_name", "owner_team", "schedule_cron", "criticality"
    )


def orphan_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job id missing from the catalog: runs, failures and the business-date span.

    Runs are reduced to one row per job id before the anti join, so a busy
    job id costs one row in the join rather than all its runs.
    """
    per_job = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(_failed()).alias("failed_runs"),
        F.min("business_date").alias("first_business_date"),
        F.max("business_date").alias("last_business_date"),
    )
    return per_job.join(jobs.select("job_id"), "job_id", "left_anti")


def mean_time_between_failures(runs: DataFrame) -> DataFrame:
    """Per job with failures: count, first and last failure, mean hours between consecutive failures.

    The mean gap of consecutive failures telescopes to (last - first) / (n - 1),
    so no ordering of the failures is needed.
    """
    failures = runs.where(_failed()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("started_at").alias("first_failure"),
        F.max("started_at").alias("last_failure"),
    )
    span_hours = (F.unix_micros("last_failure") - F.unix_micros("first_failure")) / 3_600_000_000.0
    return failures.withColumn(
        "mtbf_hours", F.when(F.col("failures") > 1, span_hours / (F.col("failures") - 1)).cast("double")
    )


def job_sla_compliance_trend(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per catalogued job and ISO week of business date: runs, share within SLA, change from the week before.

    The change is null when the job had no runs in the week before.  It is a window over each job's weekly rows (one
    row per week), never over its runs.
    """
    weekly = (
        _matched_runs(runs, jobs)
        .groupBy("job_id", F.date_trunc("week", "business_date").cast("date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_where(~F.col("sla_breached")).alias("within_sla"),
        )
        .withColumn("compliance_pct", ratio_half_up(F.col("within_sla") * 100, F.col("runs")))
    )
    weeks = Window.partitionBy("job_id").orderBy("week_start")
    in_a_row = F.datediff("week_start", F.lag("week_start").over(weeks)) == 7
    previous = F.when(in_a_row, F.lag("compliance_pct").over(weeks))
    return weekly.withColumn("change_pct", F.round(F.col("compliance_pct") - previous, 2))


def error_budget_burn(runs: DataFrame, jobs: DataFrame, window_days: int = 30, budget: float = 0.1) -> DataFrame:
    """Per job and window of ``window_days`` business dates: failed or breaching runs against the error budget.

    Windows end on every date from the first to the last business date of the
    matched runs.  ``burn_rate`` is 1 when ``spent_runs`` uses up the budget, the
    share ``budget`` of the window's runs.  Runs are first counted per job and date;
    only these counts are copied to the windows that hold them.
    """
    daily = _matched_runs(runs, jobs).groupBy("job_id", "business_date").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(_failed()).alias("failed_runs"),
        count_where(F.col("sla_breached")).alias("sla_breaches"),
        count_where(_failed() | F.col("sla_breached")).alias("spent_runs"),
    )
    last = daily.agg(F.max("business_date").alias("last"))
    ends = F.sequence("business_date", F.least(F.date_add("business_date", window_days - 1), "last"))
    counts = ("runs", "failed_runs", "sla_breaches", "spent_runs")
    return (
        daily.join(F.broadcast(last), F.col("business_date") <= F.col("last"))  # one row
        .select("job_id", F.explode(ends).alias("window_end"), *counts)
        .groupBy("job_id", "window_end")
        .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
        .withColumn("burn_rate", F.col("spent_runs") / (F.lit(budget) * F.col("runs")))
    )
