"""How late and failed jobs hold up the jobs that depend on them, directly or through others.

Effects travel along the dependencies in rounds.  A round carries only what the
round before changed one edge further and keeps, per job and date, the greatest
lateness that has arrived.  Lateness never grows on its way, so loops come to
rest, and the number of rounds is that of the edges in the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, RUN_SUCCESS, count_where, seconds_between, timestamp_plus_seconds
from runwatch.sources.tables import checkpointed

_KEY = ["job_id", "business_date"]


def _lateness(seconds: Column, job: str) -> Column:
    """Ordered so that the smallest is the greatest lateness; of equal ones, that of the smallest job."""
    return F.when(seconds > 0, F.struct((-seconds).alias("negative"), F.col(job).alias("job")))


def delivery_problems(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job and date with a problem: how late its first success ended, or that it failed and never succeeded."""
    succeeded = F.col("status") == RUN_SUCCESS
    daily = runs.groupBy(*_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.min(F.when(succeeded, F.col("completed_at"))).alias("delivered_at"),
        F.bool_or(succeeded).alias("delivered"),
        F.bool_or(F.col("status") == RUN_FAILED).alias("failed"),
    )
    due = timestamp_plus_seconds("started_at", F.col("sla_minutes") * 60)
    problems = daily.join(jobs.select("job_id", "sla_minutes"), "job_id").select(
        *_KEY,
        _lateness(seconds_between(due, "delivered_at"), "job_id").alias("late"),
        (F.col("failed") & ~F.col("delivered")).alias("blocked"),
    )
    return problems.where(F.col("late").isNotNull() | F.col("blocked"))


def downstream_delay_trace(runs: DataFrame, jobs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per job and business date that an upstream problem reaches: whether it is blocked, and the delay with its origin.

    An edge absorbs delays up to its ``expected_lag_minutes``.  Runs and edges of
    jobs missing from ``jobs`` are ignored.  Each round is checkpointed.
    """
    known = jobs.select("job_id")
    edges = checkpointed(
        dependencies.join(known.toDF("upstream_job_id"), "upstream_job_id", "left_semi")
        .join(known.toDF("downstream_job_id"), "downstream_job_id", "left_semi")
        .select(
            F.col("upstream_job_id").alias("job_id"),
            "downstream_job_id",
            (F.greatest(F.coalesce("expected_lag_minutes", F.lit(0)), F.lit(0)) * 60).alias("absorbed"),
        )
    )
    moving = checkpointed(delivery_problems(runs, jobs))
    reached = moving.where(F.lit(False)).select("*", F.lit(True).alias("changed"))
    while not moving.isEmpty():
        arriving = moving.join(edges, "job_id").select(
            F.col("downstream_job_id").alias("job_id"),
            "business_date",
            _lateness(-F.col("late.negative") - F.col("absorbed"), "late.job").alias("late"),
            "blocked",
        )
        known_before = reached.select(*_KEY, "late", "blocked", F.lit(True).alias("before"))
        merged = known_before.unionByName(arriving.withColumn("before", F.lit(False))).groupBy(*_KEY).agg(
            F.min("late").alias("late"),
            F.bool_or("blocked").alias("blocked"),
            F.min(F.when(F.col("before"), F.col("late"))).alias("late_before"),
            F.coalesce(F.bool_or(F.when(F.col("before"), F.col("blocked"))), F.lit(False)).alias("blocked_before"),
        )
        changed = ~F.col("late").eqNullSafe(F.col("late_before")) | (F.col("blocked") != F.col("blocked_before"))
        lasting = merged.where(F.col("late").isNotNull() | F.col("blocked"))
        reached = checkpointed(lasting.select(*_KEY, "late", "blocked", changed.alias("changed")))
        moving = reached.where("changed").drop("changed")
    return reached.select(
        *_KEY,
        "blocked",
        F.coalesce(-F.col("late.negative"), F.lit(0)).cast("long").alias("delay_seconds"),
        F.col("late.job").alias("delayed_by"),
    )


def stale_input_results(runs: DataFrame, jobs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Successful results that were built before a job upstream had delivered that date's data.

    A result is a job's last started success of a business date; a job delivers when its first success
    of the date completes.  Per result, the direct upstream jobs that delivered after it started are
    late, and those that only failed are missing.  A rerun from ``rerun_from`` on has all inputs; there
    is no such time while any is missing.
    """
    known = jobs.select("job_id")
    succeeded = F.col("status") == RUN_SUCCESS
    started = F.when(succeeded, F.struct("started_at", "run_id"))
    daily = runs.join(known, "job_id", "left_semi").groupBy(*_KEY).agg(
        F.max(started).alias("result"),
        F.min(F.when(succeeded, F.col("completed_at"))).alias("delivered_at"),
        F.bool_or(F.col("status") == RUN_FAILED).alias("failed"),
    )
    upstream = daily.where(F.col("delivered_at").isNotNull() | F.col("failed")).select(
        F.col("job_id").alias("upstream_job_id"), "business_date", "delivered_at"
    )
    edges = dependencies.where("upstream_job_id != downstream_job_id").select("upstream_job_id", "downstream_job_id").distinct()
    inputs = edges.join(upstream, "upstream_job_id").withColumnRenamed("downstream_job_id", "job_id")
    missing, late = F.col("delivered_at").isNull(), F.col("delivered_at") > F.col("result.started_at")
    # An edge joins one row per job and date on both sides, so busy jobs weigh no more than others.
    return (
        daily.where(F.col("result").isNotNull())
        .select(*_KEY, "result")
        .join(inputs, _KEY)
        .where(missing | late)
        .groupBy(*_KEY, "result")
        .agg(
            count_where(late).alias("late_inputs"),
            count_where(missing).alias("missing_inputs"),
            F.max("delivered_at").alias("latest"),
        )
        .select(
            *_KEY, "result.run_id", "result.started_at", "late_inputs", "missing_inputs",
            F.when(F.col("missing_inputs") == 0, F.col("latest")).alias("rerun_from"),
        )
    )
