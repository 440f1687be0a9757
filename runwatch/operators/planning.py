"""Orders of work that follow from the job dependencies: what to rerun, and when jobs could start.

Both follow the longest way through the dependencies.  A round takes what arrived in the round
before one edge further, so a job is reached once for each length of a way to it, and the
number of rounds is that of the edges in the longest chain.  Loops are merged or left out
first; otherwise the rounds would not end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, RUN_SUCCESS
from runwatch.operators.loops import loop_groups
from runwatch.sources.tables import checkpointed


def _known_edges(dependencies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct edges ``up`` -> ``down`` between jobs of ``jobs``."""
    edges = dependencies.select(F.col("upstream_job_id").alias("up"), F.col("downstream_job_id").alias("down")).distinct()
    known = jobs.select("job_id")
    edges = edges.join(known.toDF("up"), "up", "left_semi").join(known.toDF("down"), "down", "left_semi")
    return edges.select("up", "down")


def recovery_plan(runs: DataFrame, jobs: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Per business date, the jobs to rerun: those that only failed and all that depend on them, in waves.

    A wave can start once the waves before it are done.  Jobs that wait for each other in a loop
    share a wave.  Runs and edges of jobs missing from ``jobs`` are ignored.
    """
    edges = checkpointed(_known_edges(dependencies, jobs))
    loops = loop_groups(edges)
    members = checkpointed(
        jobs.select("job_id").distinct().join(loops, "job_id", "left").select(
            "job_id", F.coalesce("group", "job_id").alias("group"), F.col("group").isNotNull().alias("in_loop")
        )
    )
    group_of = members.select("job_id", "group")
    steps = checkpointed(
        edges.join(group_of.toDF("up", "group"), "up").join(group_of.toDF("down", "next"), "down")
        .where("group != next").select("group", "next").distinct()
    )
    outcomes = runs.groupBy("job_id", "business_date").agg(
        F.bool_or(F.col("status") == RUN_FAILED).alias("failed"), F.bool_or(F.col("status") == RUN_SUCCESS).alias("delivered")
    )
    undelivered = checkpointed(
        outcomes.where("failed AND NOT delivered").join(members, "job_id").select("business_date", "job_id", "group")
    )
    wave, waves = undelivered.select("business_date", "group").distinct(), []
    while not waves or not wave.isEmpty():
        waves.append(wave.withColumn("wave", F.lit(len(waves) + 1).cast("long")))
        wave = checkpointed(wave.join(steps, "group").select("business_date", F.col("next").alias("group")).distinct())
    # A plan holds all that depends on its jobs, so its longest ways start at undelivered jobs.
    planned = reduce(DataFrame.unionByName, waves).groupBy("business_date", "group").agg(F.max("wave").alias("wave"))
    failed = undelivered.select("business_date", "job_id", F.lit(True).alias("undelivered"))
    return planned.join(members, "group").join(failed, ["business_date", "job_id"], "left").select(
        "business_date", "job_id", F.coalesce("undelivered", F.lit(False)).alias("undelivered"), "in_loop", "wave"
    )


def typical_starts(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job, the medians of when its first success of a business date starts, in seconds of the day, and how long it takes."""
    first = F.struct("completed_at", "started_at", "run_id", "duration_seconds")
    daily = (
        runs.where(F.col("status") == RUN_SUCCESS).join(jobs.select("job_id"), "job_id", "left_semi")
        .groupBy("job_id", "business_date").agg(F.min(first).alias("run"))
    )
    since_midnight = F.unix_micros("run.started_at") - F.unix_micros(F.col("business_date").cast("timestamp"))
    seconds = daily.select("job_id", F.floor(since_midnight / 1_000_000).alias("start"), "run.duration_seconds")
    return seconds.groupBy("job_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY start)").cast("long").alias("typical_start"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)").cast("long").alias("typical_seconds"),
    )


def job_schedule_alignment(runs: DataFrame, jobs: DataFrame, dependencies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """When each job could start with its inputs ready, against when it does; and the jobs left out because of a loop.

    Jobs without a successful run are left out with their edges.
    """
    typical = checkpointed(typical_starts(runs, jobs))
    edges = checkpointed(_known_edges(dependencies, typical))
    loops = loop_groups(edges)
    timed = checkpointed(typical.join(loops, "job_id", "left_anti"))
    edges = checkpointed(_known_edges(edges.toDF("upstream_job_id", "downstream_job_id"), timed))
    seconds = timed.select(F.col("job_id").alias("up"), "typical_seconds")
    steps = checkpointed(edges.join(seconds, "up"))
    first = timed.join(edges.select(F.col("down").alias("job_id")), "job_id", "left_anti")
    arriving, rounds = first.select("job_id", F.col("typical_start").alias("start")), []
    while not rounds or not arriving.isEmpty():
        rounds.append(arriving)
        ready = arriving.withColumnRenamed("job_id", "up").join(steps, "up")
        later = ready.groupBy("down").agg(F.max(F.col("start") + F.col("typical_seconds")).alias("start"))
        arriving = checkpointed(later.withColumnRenamed("down", "job_id"))
    earliest = reduce(DataFrame.unionByName, rounds).groupBy("job_id").agg(F.max("start").alias("earliest_start"))
    earliest = checkpointed(earliest)
    # Ordered so that the smallest is the latest to finish; of equal ones, the smallest job.
    finish = F.struct((-F.col("earliest_start") - F.col("typical_seconds")).alias("negative"), F.col("up").alias("job"))
    last_input = steps.join(earliest.withColumnRenamed("job_id", "up"), "up").groupBy("down").agg(F.min(finish).alias("input"))
    aligned = timed.join(earliest, "job_id").join(last_input.withColumnRenamed("down", "job_id"), "job_id", "left").select(
        "job_id", "typical_start", "typical_seconds", "earliest_start", F.col("input.job").alias("waits_for"),
        (F.col("typical_start") - F.col("earliest_start")).alias("slack_seconds"),
    )
    return aligned, loops.select("job_id", F.col("group").alias("loop"), F.lit("dependency_loop").alias("reason"))
