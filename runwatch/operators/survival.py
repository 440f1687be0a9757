"""The chance that a run which is still going will miss its runtime limit.

Runs that failed, were skipped or are still unfinished have not shown how long they would have
taken to complete.  Leaving them out would make jobs look faster than they are, so they count as
censored: up to the time that they lasted, they had not completed.  The product-limit estimate
uses both kinds of runs.

Runs are first counted per job and duration.  What has to be put in order is thus bounded by
the range of durations, not by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import RUN_RUNNING, RUN_SUCCESS, count_where
from runwatch.operators.runs import latest_reports

PERCENTS = (0, 25, 50, 75)


def observed_durations(run_log: DataFrame) -> DataFrame:
    """How long each run lasted, so far if its newest report is ``RUNNING``, and whether it completed."""
    lasted = F.when(F.col("reason").isNull(), F.col("duration_seconds")).when(
        F.col("status") == RUN_RUNNING, F.floor((F.unix_micros("logged_at") - F.unix_micros("started_at")) / 1_000_000)
    )
    completed = F.col("reason").isNull() & (F.col("status") == RUN_SUCCESS)
    reports = latest_reports(run_log, with_messages=False)
    return reports.select("job_id", lasted.cast("long").alias("seconds"), completed.alias("completed")).where("seconds IS NOT NULL")


def sla_breach_risk(run_log: DataFrame, jobs: DataFrame, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Per job with a completed run and share of its limit that has passed: runs that lasted longer, and their chance to miss the limit.

    A chance is the estimated share of runs not completed by the limit among those not completed by then; NULL if
    no run lasted longer.
    """
    counts = observed_durations(run_log).groupBy("job_id", "seconds").agg(
        F.count(F.lit(1)).alias("runs"), count_where(F.col("completed")).alias("completed")
    )
    longest_first = Window.partitionBy("job_id").orderBy(F.desc("seconds"))
    limits = jobs.where("sla_minutes > 0").select("job_id", (F.col("sla_minutes") * 60).alias("limit"))
    at_risk = counts.withColumn("at_risk", F.sum("runs").over(longest_first)).join(limits, "job_id")
    # All runs completing at one duration bring the estimate to zero, whose logarithm doesn't exist.
    step = F.when(F.col("completed") < F.col("at_risk"), F.log(1 - F.col("completed") / F.col("at_risk")))
    to_zero = F.col("completed") == F.col("at_risk")
    # Both estimates share the factors up to the time that has passed, so only the later ones count.
    by_limit = F.col("seconds") <= F.col("limit")
    figures = [F.sum("completed").alias("all_completed")]
    for percent in percents:
        later = F.col("seconds") * 100 > F.col("limit") * percent
        chance = F.when(F.bool_or(later & by_limit & to_zero), 0.0).otherwise(
            F.exp(F.coalesce(F.sum(F.when(later & by_limit, step)), F.lit(0.0)))
        )
        beyond = F.coalesce(F.sum(F.when(later, F.col("runs"))), F.lit(0))
        figures.append(
            F.struct(
                F.lit(percent).cast("long").alias("elapsed_percent"),
                beyond.alias("runs_beyond"),
                F.when(beyond > 0, chance).alias("breach_chance"),
            ).alias(f"at_{percent}")
        )
    judged = at_risk.groupBy("job_id").agg(*figures).where("all_completed > 0")
    return judged.select("job_id", F.inline(F.array(*[F.col(f"at_{percent}") for percent in percents])))
