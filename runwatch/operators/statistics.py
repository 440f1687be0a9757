"""Duration statistics per job: quantiles, SLA suggestions, robust anomaly flags, activity estimates.

Quantiles use ``percentile_approx`` (a mergeable sketch, partially aggregated
before the shuffle).  The anomaly flags need the exact lower median and the
median absolute deviation; they are read from a per-job histogram of
durations (one row per job and distinct duration), whose size is bounded by
the range of durations rather than by the number of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, RUN_SUCCESS

QUANTILE_ACCURACY = 10_000


def job_duration_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per job: exact run count and approximate median and 95th-percentile duration.

    With ``accuracy`` 10,000 the rank error is at most runs / 10,000, and each
    reported value is a duration that occurred.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (
        runs.groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select(
            "job_id",
            "runs",
            F.col("_q")[0].cast("long").alias("p50_seconds"),
            F.col("_q")[1].cast("long").alias("p95_seconds"),
        )
    )


def sla_recommendation(
    runs: DataFrame,
    jobs: DataFrame,
    min_runs: int = 20,
    headroom_percent: int = 20,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Suggest an SLA per job: the 95th percentile of successful durations plus headroom, in whole minutes.

    ``change`` is ``raise`` when the suggestion exceeds the current SLA,
    ``lower`` when it is under half of it, else ``keep``.  The minute rounding
    is exact integer arithmetic: ceil(p95 * (100 + headroom) / 6000).
    """
    successful = runs.where(F.col("status") == RUN_SUCCESS)
    stats = (
        successful.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("successful_runs"),
            F.percentile_approx("duration_seconds", 0.95, accuracy).cast("long").alias("p95_seconds"),
        )
        .where(F.col("successful_runs") >= min_runs)
    )
    scaled = F.col("p95_seconds") * (100 + headroom_percent)
    suggested = ((scaled + 5999) - F.pmod(scaled + 5999, F.lit(6000))) / 6000
    joined = stats.join(jobs.select("job_id", "sla_minutes"), "job_id").withColumn(
        "suggested_sla_minutes", suggested.cast("long")
    )
    change = (
        F.when(F.col("suggested_sla_minutes") > F.col("sla_minutes"), F.lit("raise"))
        .when(F.col("suggested_sla_minutes") * 2 < F.col("sla_minutes"), F.lit("lower"))
        .otherwise(F.lit("keep"))
    )
    return joined.select(
        "job_id", "sla_minutes", "successful_runs", "p95_seconds", "suggested_sla_minutes", change.alias("change")
    )


def _lower_median(hist: DataFrame, value: str, by: tuple[str, ...] = ("job_id",)) -> DataFrame:
    """Per group, the value at rank ceil(n / 2) of a (*by, value, c) histogram, with n."""
    group = Window.partitionBy(*by)
    cumulative = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select(*by, value, F.sum("c").over(cumulative).alias("cum"), F.sum("c").over(group).alias("n"))
    half = F.ceil(F.col("n") / 2)
    return ranked.groupBy(*by).agg(
        F.min(F.when(F.col("cum") >= half, F.col(value))).alias("median"), F.max("n").alias("n")
    )


def duration_anomaly_flags(runs: DataFrame, min_runs: int = 10, threshold: float = 5.0) -> DataFrame:
    """Runs whose duration is more than ``threshold`` median absolute deviations from their job's median.

    Median and MAD are exact lower medians computed on the duration
    histogram.  The flagged (job, duration) values are joined back to the
    runs on both columns, which spreads a busy job over its distinct values.
    """
    hist = runs.groupBy("job_id", "duration_seconds").agg(F.count(F.lit(1)).alias("c"))
    med = _lower_median(hist, "duration_seconds").withColumnRenamed("median", "median_seconds")
    deviations = (
        hist.join(med.select("job_id", "median_seconds"), "job_id")
        .groupBy("job_id", F.abs(F.col("duration_seconds") - F.col("median_seconds")).alias("dev"))
        .agg(F.sum("c").alias("c"))
    )
    mad = _lower_median(deviations, "dev").select("job_id", F.col("median").alias("mad_seconds"))
    stats = med.join(mad, "job_id").where((F.col("n") >= min_runs) & (F.col("mad_seconds") > 0))
    outlying = (
        hist.join(stats, "job_id")
        .where(F.abs(F.col("duration_seconds") - F.col("median_seconds")) > F.col("mad_seconds") * threshold)
        .select("job_id", "duration_seconds", "median_seconds", "mad_seconds")
    )
    return runs.select("run_id", "job_id", "duration_seconds").join(
        outlying, ["job_id", "duration_seconds"]
    ).select(
        "run_id",
        "job_id",
        "duration_seconds",
        F.col("median_seconds").cast("long"),
        F.col("mad_seconds").cast("long"),
        ((F.col("duration_seconds") - F.col("median_seconds")) / F.col("mad_seconds")).cast("double").alias("score"),
    )


def approx_daily_active_jobs(runs: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per business date: runs, and HyperLogLog++ estimates of active and failing jobs."""
    return runs.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.approx_count_distinct("job_id", relative_error).alias("active_jobs"),
        F.approx_count_distinct(F.when(F.col("status") == RUN_FAILED, F.col("job_id")), relative_error).alias(
            "failing_jobs"
        ),
    )


def job_runtime_regression(
    runs: DataFrame,
    recent_days: int = 7,
    baseline_days: int = 28,
    factor: float = 1.5,
) -> DataFrame:
    """Jobs whose recent median duration grew well past their baseline median, before SLAs start breaking.

    Periods are counted back from the latest business date in the data: the
    last ``recent_days`` dates, and the ``baseline_days`` dates before them.
    Medians are exact lower medians of successful runs, read from per-job,
    per-period duration histograms.  Every job with successful runs in both
    periods is listed, with their numbers; ``regressed`` is true when the recent
    median exceeds ``factor`` times the baseline median.
    """
    successful = runs.where(F.col("status") == RUN_SUCCESS).select("job_id", "business_date", "duration_seconds")
    latest = successful.agg(F.max("business_date")).first()[0]
    if latest is None:
        latest = dt.date(1970, 1, 1)
    age = F.datediff(F.lit(latest), F.col("business_date"))
    period = F.when(age < recent_days, F.lit("recent")).when(age < recent_days + baseline_days, F.lit("baseline"))
    hist = (
        successful.select("job_id", period.alias("period"), "duration_seconds")
        .where(F.col("period").isNotNull())
        .groupBy("job_id", "period", "duration_seconds")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    medians = _lower_median(hist, "duration_seconds", ("job_id", "period"))
    wide = medians.groupBy("job_id").pivot("period", ["recent", "baseline"]).agg(
        F.first("median").alias("median"), F.first("n").alias("runs")
    )
    return wide.where("recent_runs > 0 AND baseline_runs > 0").select(
        "job_id",
        F.col("baseline_runs").cast("long"),
        F.col("baseline_median").cast("long").alias("baseline_median_seconds"),
        F.col("recent_runs").cast("long"),
        F.col("recent_median").cast("long").alias("recent_median_seconds"),
        (F.col("recent_median") > F.col("baseline_median") * factor).alias("regressed"),
    )
