"""Batch monitoring jobs over a folder of raw inputs; each returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import (
    audit,
    catalog,
    contention,
    dependencies,
    health,
    incidents,
    planning,
    quality,
    reports,
    runs,
    schedules,
    shifts,
    statistics,
    survival,
    timeline,
)
from runwatch.plans.inputs import Inputs
from runwatch.sources import overwrite_table, work_folder


def _write(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None, *partition_by: str) -> DataFrame:
    """Replace the table ``name`` in ``out_dir`` (by default a new work folder) with ``df``; returns the stored rows."""
    path = f"{(out_dir or work_folder(spark, name)).rstrip('/')}/{name}"
    overwrite_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ---- conformed tables ---------------------------------------------------------


def run_log_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``batch_runs``, one conformed row per finished, complete run, and the quarantine in one pass; returns the runs."""
    from runwatch.plans.storage import store_run_reports

    path = f"{(out_dir or work_folder(spark, 'run_log_ingest')).rstrip('/')}/run_reports"
    return store_run_reports(Inputs(spark, folder), path)["batch_runs"]


def run_log_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the run reports that cannot become runs, with the reason; returns the stored rows."""
    return _write(spark, runs.run_log_quarantine(Inputs(spark, folder).run_log), "rejected_run_reports", out_dir)


def job_catalog_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``batch_jobs``, the complete current definition of every job, and the rejected jobs; returns the stored jobs."""
    i = Inputs(spark, folder)
    _write(spark, catalog.job_catalog_rejects(i.job_catalog), "rejected_jobs", out_dir)
    return _write(spark, i.jobs, "batch_jobs", out_dir)


def job_catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs left out of ``batch_jobs``: newest revision lacks a required value."""
    return catalog.job_catalog_rejects(Inputs(spark, folder).job_catalog)


def job_catalog_history(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Every version of every job definition with its validity period, merged into a stored history."""
    from runwatch.plans.incremental import refresh_catalog_history

    path = history_path or work_folder(spark, "job_catalog_history")
    return refresh_catalog_history(spark, path, Inputs(spark, folder).job_catalog)


def daily_health_mart_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``mart_daily_job_health``: per business date, runs, outcomes, breaches, rate, mean duration, rows."""
    return _write(spark, Inputs(spark, folder).mart, "mart_daily_job_health", out_dir)


def daily_health_revisions(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Append every state that the daily health mart went through since the last stored day; returns the stored history."""
    from runwatch.plans.incremental import append_health_revisions

    i = Inputs(spark, folder)
    return append_health_revisions(spark, history_path or work_folder(spark, "health_revisions"), i.run_log, i.job_catalog)


def incident_pattern_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``incident_patterns``: error codes recurring across failed runs, with reach and advice."""
    return _write(spark, Inputs(spark, folder).patterns, "incident_patterns", out_dir)


def quality_ledger_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``data_quality_checks``: load verdicts of every run plus completion-gate rows of failed runs."""
    return _write(spark, Inputs(spark, folder).checks, "data_quality_checks", out_dir)


# ---- run and SLA figures --------------------------------------------------------


def sla_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued runs with their SLA and whether they breached it."""
    i = Inputs(spark, folder)
    return health.sla_flags(i.lean_runs, i.jobs)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of totals over all runs."""
    return health.run_summary(Inputs(spark, folder).lean_runs)


def sla_breach_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of catalogued runs that breached their SLA."""
    i = Inputs(spark, folder)
    return health.sla_breach_count(i.lean_runs, i.jobs)


def quality_failure_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of failed quality checks, gate rows included."""
    return health.quality_failure_count(Inputs(spark, folder).checks)


def monitoring_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five headline figures in one row."""
    i = Inputs(spark, folder)
    return health.monitoring_summary(i.lean_runs, i.jobs, i.checks)


def job_reliability_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: runs, failures, breaches, success rate, mean duration and last start."""
    i = Inputs(spark, folder)
    return health.job_reliability_scorecard(i.lean_runs, i.jobs)


def job_sla_compliance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and week: share of runs within SLA and the change from the previous week."""
    i = Inputs(spark, folder)
    return health.job_sla_compliance_trend(i.lean_runs, i.jobs)


def owner_team_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """The daily health mart split by owning team."""
    i = Inputs(spark, folder)
    return health.owner_team_daily_health(i.lean_runs, i.jobs)


def domain_health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, failures and breaches by domain and criticality, with subtotals and a total."""
    i = Inputs(spark, folder)
    return health.domain_health_rollup(i.lean_runs, i.jobs)


def job_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's most recent run."""
    i = Inputs(spark, folder)
    return health.job_latest_status(i.lean_runs, i.jobs)


def jobs_without_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued jobs that never reported a run."""
    i = Inputs(spark, folder)
    return health.jobs_without_runs(i.jobs, i.lean_runs)


def orphan_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of job ids missing from the catalog, per job id."""
    i = Inputs(spark, folder)
    return health.orphan_runs(i.lean_runs, i.jobs)


def mean_time_between_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: failures and the mean time between consecutive failures."""
    return health.mean_time_between_failures(Inputs(spark, folder).lean_runs)


def run_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Run keys shared by several different runs."""
    return runs.run_id_collisions(Inputs(spark, folder).run_log)


def late_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date: final reports and how many reached the log late."""
    return runs.late_run_reports(Inputs(spark, folder).run_log)


# ---- incidents ---------------------------------------------------------------------


def attach_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed run with remediation advice for its error code."""
    i = Inputs(spark, folder)
    return incidents.attach_recommendation(i.lean_runs, i.error_playbook)


def top_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent recurring failure patterns."""
    return incidents.top_incidents(Inputs(spark, folder).patterns, k=3)


def recurring_failures(spark: SparkSession, folder: str) -> DataFrame:
    """All recurring failure patterns, most frequent first."""
    return incidents.recurring_failures(Inputs(spark, folder).patterns)


def approx_incident_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring failure patterns with the distinct-job count estimated."""
    i = Inputs(spark, folder)
    return incidents.approx_incident_patterns(i.lean_runs, i.error_playbook)


def windowed_incident_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Failure patterns recurring within a sliding seven-day window."""
    i = Inputs(spark, folder)
    return incidents.windowed_incident_patterns(i.lean_runs, i.error_playbook, window_days=7)


def error_code_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs per business date and error code, with the date's share."""
    return incidents.error_code_daily_trend(Inputs(spark, folder).lean_runs)


# ---- data quality --------------------------------------------------------------------


def check_key_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader run: loaded booking rows without a key."""
    return quality.check_key_not_null(Inputs(spark, folder).booking_loads, "booking_id", "run_id")


def check_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader run: surplus loaded booking rows repeating a key."""
    return quality.check_key_unique(Inputs(spark, folder).booking_loads, "booking_id", "run_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader run: loaded booking rows with a status outside the accepted set."""
    return quality.check_accepted_values(Inputs(spark, folder).booking_loads, "booking_status", by="run_id")


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader run: gap between rows extracted and rows loaded."""
    i = Inputs(spark, folder)
    return quality.check_row_count(i.booking_extract, i.booking_loads, "run_id")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader run: loaded booking rows pointing to an unregistered provider."""
    i = Inputs(spark, folder)
    return quality.check_foreign_key(i.booking_loads, i.provider_registry, "provider_id", by="run_id")


def run_load_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """All five load checks measured for every non-failed run."""
    i = Inputs(spark, folder)
    m = quality.run_measurements(i.lean_runs, i.booking_extract, i.booking_loads, i.provider_registry, i.check_rules)
    return m.select("run_id", "check_name", "failed_records")


def check_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Each measurement judged against its rule's threshold."""
    i = Inputs(spark, folder)
    m = quality.run_measurements(i.lean_runs, i.booking_extract, i.booking_loads, i.provider_registry, i.check_rules)
    return quality.check_verdict(m, i.check_rules).select(
        "run_id", "check_name", "failed_records", "threshold_failed_records", "status"
    )


def completion_gate(spark: SparkSession, folder: str) -> DataFrame:
    """One failing completion check per failed run."""
    return quality.completion_gate(Inputs(spark, folder).lean_runs)


def check_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pass and fail counts per quality check."""
    i = Inputs(spark, folder)
    return quality.check_failure_rates(i.checks, i.lean_runs)


def check_rule_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Checks whose daily failure rate rises well above their trailing 28-day rate."""
    i = Inputs(spark, folder)
    return quality.check_rule_drift(i.checks, i.lean_runs, trailing_days=28, factor=2.0)


def reported_vs_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loader runs whose reported counts disagree with the rows extracted and loaded."""
    i = Inputs(spark, folder)
    return quality.reported_vs_loaded_rows(i.lean_runs, i.booking_extract, i.booking_loads)


def load_violation_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the loaded booking rows behind failed load checks, one row per row and reason; returns the stored rows."""
    i = Inputs(spark, folder)
    return _write(spark, quality.load_violation_rows(i.booking_loads, i.provider_registry), "load_violations", out_dir)


def provider_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider and load date: loaded rows and rows breaking each row-level load rule."""
    i = Inputs(spark, folder)
    return quality.provider_load_quality(i.booking_loads, i.provider_registry)


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every declared NOT NULL, primary key and foreign key of the five tables, built and stored first."""
    i = Inputs(spark, folder)
    base = work_folder(spark, "contract_violations")
    jobs = i.jobs = _write(spark, i.jobs, "batch_jobs", base)
    batch_runs = i.lean_runs = _write(spark, i.lean_runs, "batch_runs", base)
    return audit.contract_violations(
        {
            "batch_jobs": jobs,
            "batch_runs": batch_runs,
            "data_quality_checks": _write(spark, i.checks, "data_quality_checks", base),
            "incident_patterns": _write(spark, i.patterns, "incident_patterns", base),
            "mart_daily_job_health": _write(spark, i.mart, "mart_daily_job_health", base),
        }
    )


# ---- reports -----------------------------------------------------------------------------


def daily_reliability_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The daily health mart, oldest date first."""
    return reports.daily_reliability_trend(Inputs(spark, folder).mart)


def failed_critical_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs of high and critical jobs, newest date first."""
    i = Inputs(spark, folder)
    return reports.failed_critical_jobs(i.runs, i.jobs)


def failed_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Failed quality checks with run date and job name, newest first."""
    i = Inputs(spark, folder)
    return reports.failed_quality_checks(i.checks, i.lean_runs, i.jobs)


# ---- order-dependent questions ------------------------------------------------------------


def consecutive_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs failing on at least three consecutive runs."""
    return timeline.consecutive_failure_streaks(Inputs(spark, folder).lean_runs, min_runs=3)


def sla_breach_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs breaching their SLA on at least three consecutive runs."""
    i = Inputs(spark, folder)
    return timeline.sla_breach_streaks(i.lean_runs, i.jobs, min_runs=3)


def retry_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """For each failed run, the first later success of the same job and business date."""
    return timeline.retry_recovery(Inputs(spark, folder).lean_runs)


def sla_breaches_as_of_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs judged against the SLA in force when they started."""
    i = Inputs(spark, folder)
    return timeline.sla_breaches_as_of_run(i.lean_runs, i.job_catalog)


def run_concurrency_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most runs executing at one instant."""
    return timeline.run_concurrency_peak(Inputs(spark, folder).lean_runs)


def lock_contention_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that run while another job fails on a target lock, and how usual that is."""
    return contention.lock_contention_pairs(Inputs(spark, folder).lean_runs, min_failures=2)


# ---- duration statistics ----------------------------------------------------------------------


def job_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: approximate median and 95th-percentile duration."""
    return statistics.job_duration_quantiles(Inputs(spark, folder).lean_runs)


def sla_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested SLA per job from its successful durations."""
    i = Inputs(spark, folder)
    return statistics.sla_recommendation(i.lean_runs, i.jobs, min_runs=20, headroom_percent=20)


def duration_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Runs far from their job's median duration, by median absolute deviation."""
    return statistics.duration_anomaly_flags(Inputs(spark, folder).lean_runs, min_runs=10, threshold=5.0)


def job_runtime_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose median duration over the last 7 business dates exceeds 1.5 times the 28 dates before."""
    return statistics.job_runtime_regression(Inputs(spark, folder).lean_runs, 7, 28, 1.5)


def runtime_shift_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a job became lastingly slower or faster, with its median duration before and after."""
    return shifts.runtime_shift_dates(Inputs(spark, folder).lean_runs, min_runs=20, factor=1.25)


def approx_daily_active_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date: runs and estimated active and failing jobs."""
    return statistics.approx_daily_active_jobs(Inputs(spark, folder).lean_runs)


# ---- schedules, dependencies and budgets --------------------------------------------------------


def missed_scheduled_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dates on which a job ran less often than its schedule demands; writes jobs with unreadable schedules."""
    i = Inputs(spark, folder)
    _write(spark, schedules.unreadable_schedules(i.jobs), "rejected_schedules", out_dir)
    return schedules.missed_scheduled_runs(i.lean_runs, i.jobs, i.job_catalog)


def downstream_delay_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and business date: how late or failed jobs upstream delay or block it."""
    i = Inputs(spark, folder)
    return dependencies.downstream_delay_trace(i.lean_runs, i.jobs, i.job_dependencies)


def stale_input_results(spark: SparkSession, folder: str) -> DataFrame:
    """Successful results built before that date's upstream data was delivered."""
    i = Inputs(spark, folder)
    return dependencies.stale_input_results(i.lean_runs, i.jobs, i.job_dependencies)


def recovery_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date, the jobs to rerun after failures, in waves that respect the dependencies."""
    i = Inputs(spark, folder)
    return planning.recovery_plan(i.lean_runs, i.jobs, i.job_dependencies)


def job_schedule_alignment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """When each job could start with its inputs ready, against when it does; writes the jobs left out because of a loop."""
    i = Inputs(spark, folder)
    aligned, looped = planning.job_schedule_alignment(i.lean_runs, i.jobs, i.job_dependencies)
    _write(spark, looped, "jobs_in_loops", out_dir)
    return aligned


def sla_breach_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, the chance that a run still going after part of its runtime limit will miss it."""
    i = Inputs(spark, folder)
    return survival.sla_breach_risk(i.run_log, i.jobs)


def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and 30 business dates: runs that failed or breached their SLA, against a budget of 10%."""
    i = Inputs(spark, folder)
    return health.error_budget_burn(i.lean_runs, i.jobs, window_days=30, budget=0.1)


def incident_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Failures with the same error code, grouped into incidents where at most 30 minutes lie between them."""
    i = Inputs(spark, folder)
    return incidents.incident_episodes(i.lean_runs, i.error_playbook, gap_minutes=30)
