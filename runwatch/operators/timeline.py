"""Questions about the order of runs: streaks, retries, as-of SLAs and concurrency.

All of them are answered with running figures per job and day
(``runwatch.operators.sequence``), never with a window over all runs of a job, so a
job that holds a large share of the runs is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, RUN_SUCCESS, seconds_between, sla_breached
from runwatch.operators.catalog import catalog_versions
from runwatch.operators.sequence import with_running

_RUN_ORDER = ["started_at", "run_id"]


def _streaks(narrow: DataFrame, flag: Column, min_runs: int, with_codes: bool) -> DataFrame:
    """Maximal runs of consecutive flagged rows per job, in (started_at, run_id) order.

    Rows of one streak share the number of the job's unflagged rows before them, so a
    streak is simply a group of an ordinary aggregation.
    """
    flagged = narrow.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    positioned = with_running(
        flagged, ["job_id"], F.to_date("started_at"), _RUN_ORDER, sums={"_breaks_before": ~F.col("_flag")}
    )
    measures = [
        F.count(F.lit(1)).alias("runs"),
        F.min(F.struct("started_at", "run_id")).alias("_first"),
        F.max("started_at").alias("streak_end"),
    ]
    if with_codes:
        measures.append(F.count_distinct("error_code").alias("distinct_codes"))
    streaks = (
        positioned.where(F.col("_flag"))
        .groupBy("job_id", "_breaks_before")
        .agg(*measures)
        .where(F.col("runs") >= min_runs)
    )
    cols = [
        "job_id",
        F.col("_first.run_id").alias("first_run_id"),
        F.col("_first.started_at").alias("streak_start"),
        "streak_end",
        "runs",
    ]
    if with_codes:
        cols.append("distinct_codes")
    return streaks.select(*cols)


def consecutive_failure_streaks(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Streaks of at least ``min_runs`` consecutive runs with status exactly ``FAILED`` per job."""
    narrow = runs.select("job_id", "run_id", "started_at", "error_code", "status")
    return _streaks(narrow, F.col("status") == RUN_FAILED, min_runs, with_codes=True)


def sla_breach_streaks(runs: DataFrame, jobs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Streaks of at least ``min_runs`` consecutive SLA-breaching runs per catalogued job."""
    narrow = runs.select("job_id", "run_id", "started_at", "duration_seconds").join(
        jobs.select("job_id", "sla_minutes"), "job_id"
    )
    return _streaks(narrow, sla_breached("duration_seconds", "sla_minutes"), min_runs, with_codes=False)


def retry_recovery(runs: DataFrame) -> DataFrame:
    """For each failed run, the first later successful run of the same job and business date.

    A job's runs of one date are few, so one window holds them.  It runs backwards in time, from
    the latest start to the earliest; runs that start together do not recover each other.
    """
    is_success = F.col("status") == RUN_SUCCESS
    backwards = Window.partitionBy("job_id", "business_date").orderBy(
        F.desc("started_at"), is_success.cast("int"), F.desc("run_id")
    )
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    success = F.when(is_success, F.struct("run_id", "completed_at"))
    followed = runs.select(
        "run_id", "job_id", "business_date", "started_at", "status", F.last(success, ignorenulls=True).over(later).alias("next")
    )
    return followed.where(F.col("status") == RUN_FAILED).select(
        "run_id",
        "job_id",
        "business_date",
        F.col("next.run_id").alias("recovered_by"),
        seconds_between("started_at", "next.completed_at").alias("recovery_seconds"),
    )


def sla_breaches_as_of_run(runs: DataFrame, job_catalog: DataFrame) -> DataFrame:
    """Each run judged against the SLA of the catalog version in force when it started.

    Versions and runs are merged into one order per job (time, versions first, run);
    the version in force for a run is the latest one before it.
    """
    versions = catalog_versions(job_catalog).select(
        "job_id",
        F.col("updated_at").alias("_t"),
        F.lit(None).cast("string").alias("run_id"),
        F.struct("sla_minutes").alias("_version"),
        F.lit(None).cast("long").alias("duration_seconds"),
    )
    run_rows = runs.select(
        "job_id",
        F.col("started_at").alias("_t"),
        "run_id",
        F.lit(None).cast("struct<sla_minutes:bigint>").alias("_version"),
        "duration_seconds",
    )
    # A version has no run_id, and NULL comes first.
    in_force = with_running(
        versions.unionByName(run_rows),
        ["job_id"],
        F.to_date("_t"),
        ["_t", "run_id"],
        latest={"_in_force": F.col("_version")},
    )
    matched = in_force.where(F.col("run_id").isNotNull()).withColumn("sla_minutes_then", F.col("_in_force.sla_minutes"))
    matched = matched.where(F.col("sla_minutes_then").isNotNull())
    return matched.select(
        "run_id",
        "job_id",
        F.col("_t").alias("started_at"),
        "duration_seconds",
        "sla_minutes_then",
        sla_breached("duration_seconds", "sla_minutes_then").alias("sla_breached"),
    )


def run_concurrency_peak(runs: DataFrame, lock_code: str = "TARGET_LOCK") -> DataFrame:
    """Per UTC day, the most runs executing at one instant, the earliest such instant and lock failures.

    Each run occupies ``[started_at, completed_at)``.  Starts (+1) and ends
    (-1) are summed per instant, and every calendar midnight between the first
    and last instant adds a zero change, so each day has an instant at its
    start.  The number of runs active at an instant is the running sum of the
    changes up to and including it, kept per day and then over the days; a day's
    peak is then a plain aggregation.
    """
    spans = runs.where(F.col("completed_at") > F.col("started_at")).select("started_at", "completed_at")
    changes = spans.select(F.col("started_at").alias("t"), F.lit(1).alias("d")).unionByName(
        spans.select(F.col("completed_at").alias("t"), F.lit(-1).alias("d"))
    )
    bounds = changes.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    midnights = bounds.select(
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day")
    ).select(F.to_timestamp("day").alias("t"), F.lit(0).alias("d"))
    per_instant = changes.unionByName(midnights).groupBy("t").agg(F.sum("d").cast("long").alias("d"))
    positioned = with_running(per_instant, [], F.to_date("t"), ["t"], sums={"_before": F.col("d")})
    active = positioned.select(F.to_date("t").alias("day"), "t", (F.col("_before") + F.col("d")).alias("active"))
    peaks = (
        active.groupBy("day")
        .agg(F.max(F.struct("active", (-F.unix_micros("t")).alias("neg_t"), "t")).alias("p"))
        .select("day", F.col("p.active").alias("peak_runs"), F.col("p.t").alias("peak_at"))
        .where(F.col("peak_runs") > 0)
    )
    locks = (
        runs.where((F.col("status") == RUN_FAILED) & (F.col("error_code") == lock_code))
        .groupBy(F.to_date("started_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("lock_failures"))
    )
    return peaks.join(locks, "day", "left").select(
        "day",
        F.col("peak_runs").cast("long"),
        "peak_at",
        F.coalesce(F.col("lock_failures"), F.lit(0)).cast("long").alias("lock_failures"),
    )
