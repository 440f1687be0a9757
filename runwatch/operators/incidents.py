"""Recurring failures: incident patterns, remediation advice and failure trends.

An incident pattern is an error code carried by at least two failed runs
(status exactly ``FAILED``).  Codes are compared exactly, so ``src_timeout``
and ``SRC_TIMEOUT`` are different patterns.  Advice comes from the
remediation playbook, a small table unique on ``error_code``; codes it lacks
get a generic recommendation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import DEFAULT_RECOMMENDATION, RUN_FAILED, ratio_half_up

PATTERN_COLUMNS = ["error_code", "occurrences", "affected_jobs", "first_seen", "last_seen", "recommendation"]


def coded_failures(runs: DataFrame) -> DataFrame:
    """Failed runs that carry an error code."""
    return runs.where((F.col("status") == RUN_FAILED) & F.col("error_code").isNotNull())


def attach_advice(df: DataFrame, playbook: DataFrame, default: str = DEFAULT_RECOMMENDATION) -> DataFrame:
    """Add ``recommendation`` looked up by exact ``error_code``, with a fallback for unknown or NULL codes."""
    advice = playbook.select("error_code", F.col("recommendation").alias("_advice"))
    return (
        df.join(advice, "error_code", "left")
        .withColumn("recommendation", F.coalesce(F.col("_advice"), F.lit(default)))
        .drop("_advice")
    )


def attach_recommendation(runs: DataFrame, playbook: DataFrame, default: str = DEFAULT_RECOMMENDATION) -> DataFrame:
    """Every failed run with the remediation advice for its error code."""
    failed = runs.where(F.col("status") == RUN_FAILED).select("run_id", "job_id", "error_code")
    return attach_advice(failed, playbook, default).select("run_id", "job_id", "error_code", "recommendation")


def incident_patterns(
    runs: DataFrame,
    playbook: DataFrame,
    min_occurrences: int = 2,
    default: str = DEFAULT_RECOMMENDATION,
) -> DataFrame:
    """The ``incident_patterns`` table: error codes recurring across failed runs, with reach and advice.

    The grouping is a partial-then-final aggregation, so a dominant error code
    is reduced on the map side; the exact distinct-job count adds one shuffle
    on (code, job) pairs, which are few.
    """
    patterns = (
        coded_failures(runs)
        .groupBy("error_code")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("job_id").alias("affected_jobs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
        .where(F.col("occurrences") >= min_occurrences)
    )
    return attach_advice(patterns, playbook, default).select(*PATTERN_COLUMNS)


def approx_incident_patterns(
    runs: DataFrame,
    playbook: DataFrame,
    min_occurrences: int = 2,
    relative_error: float = 0.01,
    default: str = DEFAULT_RECOMMENDATION,
) -> DataFrame:
    """Incident patterns with ``affected_jobs`` estimated by HyperLogLog++ instead of an exact distinct.

    Saves the second shuffle of the exact version on very long histories; the
    estimate is clamped to ``[1, occurrences]``.
    """
    patterns = (
        coded_failures(runs)
        .groupBy("error_code")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.approx_count_distinct("job_id", relative_error).alias("_jobs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
        .where(F.col("occurrences") >= min_occurrences)
        .withColumn("affected_jobs", F.least(F.greatest(F.col("_jobs"), F.lit(1)), F.col("occurrences")))
    )
    return attach_advice(patterns, playbook, default).select(*PATTERN_COLUMNS)


def top_incidents(patterns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent patterns (ties by error code), ranked 1..k.

    The limit runs first as a top-k (each partition keeps only its k best), so
    the ranking window sees at most k rows.
    """
    best = patterns.orderBy(F.desc("occurrences"), F.asc("error_code")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("error_code"))).cast("int")
    return best.select(
        rank.alias("rank"), "error_code", "occurrences", "affected_jobs", "recommendation"
    )


def recurring_failures(patterns: DataFrame) -> DataFrame:
    """All patterns, most frequent first, ties by error code."""
    return patterns.select(*PATTERN_COLUMNS).orderBy(F.desc("occurrences"), F.asc("error_code"))


def windowed_incident_patterns(
    runs: DataFrame,
    playbook: DataFrame,
    window_days: int = 7,
    min_occurrences: int = 2,
    default: str = DEFAULT_RECOMMENDATION,
) -> DataFrame:
    """Patterns recurring within a sliding window of business dates.

    A window ends on every date on which any coded failure occurred, and counts
    each code's failures within it.  Coded failures are first reduced to (code,
    date, job) counts; each count is then copied to the ``window_days`` dates whose
    window contains it (a constant fan-out), and one aggregation per (date, code)
    gives occurrences and distinct jobs.
    """
    daily = (
        coded_failures(runs)
        .groupBy("error_code", "business_date", "job_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offset = F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    spread = daily.select("error_code", "job_id", "n", "business_date", offset.alias("offset"))
    spread = spread.withColumn("business_date", F.date_add("business_date", F.col("offset")))
    windows = (
        spread.join(daily.select("business_date").distinct(), "business_date", "left_semi")
        .groupBy("business_date", "error_code")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.count_distinct("job_id").alias("affected_jobs"))
        .where(F.col("occurrences") >= min_occurrences)
    )
    return attach_advice(windows, playbook, default).select(
        "business_date", "error_code", "occurrences", "affected_jobs", "recommendation"
    )


def error_code_daily_trend(runs: DataFrame) -> DataFrame:
    """Failed runs per business date and error code (NULL is its own code), with the date's share.

    The share's denominator is a window over the already aggregated rows of a
    date, which hold one row per code, not one per run.
    """
    per_code = (
        runs.where(F.col("status") == RUN_FAILED)
        .groupBy("business_date", "error_code")
        .agg(F.count(F.lit(1)).alias("failed_runs"), F.count_distinct("job_id").alias("affected_jobs"))
    )
    day_total = F.sum("failed_runs").over(Window.partitionBy("business_date"))
    return per_code.withColumn("share", ratio_half_up(F.col("failed_runs"), day_total, 4))


def incident_episodes(
    runs: DataFrame,
    playbook: DataFrame,
    gap_minutes: int = 30,
    default: str = DEFAULT_RECOMMENDATION,
) -> DataFrame:
    """Failures of one error code that follow each other within ``gap_minutes``, as one incident.

    Failures that start in the same slot of ``gap_minutes`` always belong
    together.  So the window that looks for gaps only orders a code's slots, whose
    number depends on the time covered and not on the number of failures.
    """
    gap = gap_minutes * 60_000_000
    slot = F.floor(F.unix_micros("started_at") / F.lit(gap)).alias("slot")
    per_job = coded_failures(runs).groupBy("error_code", slot, "job_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("started_at", "run_id")).alias("first"),
        F.max("started_at").alias("last"),
    )
    slots = per_job.groupBy("error_code", "slot").agg(
        F.min("first.started_at").alias("slot_start"), F.max("last").alias("slot_end")
    )
    in_order = Window.partitionBy("error_code").orderBy("slot")
    quiet = F.unix_micros("slot_start") - F.unix_micros(F.lag("slot_end").over(in_order))
    numbered = slots.withColumn("opens", F.when(quiet <= gap, 0).otherwise(1)).select(
        "error_code", "slot", F.sum("opens").over(in_order).alias("episode")
    )
    episodes = (
        per_job.join(numbered, ["error_code", "slot"])
        .groupBy("error_code", "episode")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last_failure_at"),
            F.sum("n").cast("long").alias("failed_runs"),
            F.count_distinct("job_id").alias("affected_jobs"),
        )
    )
    return attach_advice(episodes, playbook, default).select(
        "error_code",
        F.col("first.started_at").alias("opened_at"),
        "last_failure_at",
        F.col("first.run_id").alias("first_run_id"),
        "failed_runs",
        "affected_jobs",
        "recommendation",
    )
