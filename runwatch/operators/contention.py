"""Which jobs run while another job fails on a target lock.

Each job's runs are first merged, quarter by quarter of an hour, into the periods during which it
was busy.  A quarter has at most as many periods as it has starting instants, however often the
job runs.  A run is then compared with the periods of the quarters that it touches, and counted
once per job, at the first period that it meets.  Only jobs with enough lock failures are compared.

Lock failures are few.  They are compared first and tell which pairs of jobs met often enough; the other
runs are then counted for these pairs only.  Those runs are dealt by job and time, and each task
gets the pairs of its jobs, so that what is shuffled and held grows with the runs and the pairs
found, not with all pairs of jobs that ever ran together.

A run of the same job is another run only where at least two of the job's runs overlap, so
those periods are kept apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import RUN_FAILED, count_where
from runwatch.operators.sequence import with_running
from runwatch.sources.tables import stored

_QUARTER = 900_000_000
_QUARTERS_A_DAY = 96
_JOB_GROUPS, _TIME_SLICES = 4, 8
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _quarters(first: str, last: str) -> Column:
    """The quarters of an hour that the microseconds from ``first`` up to, but without, ``last`` touch."""
    return F.explode(F.sequence(F.expr(f"{first} div {_QUARTER}"), F.expr(f"({last} - 1) div {_QUARTER}")))


def busy_periods(spans: DataFrame) -> DataFrame:
    """Per job, quarter and ``together`` (1 or 2): periods ``[since, until)`` in which at least so many of its runs overlap."""
    quarterly = spans.select("job_id", "since", "until", _quarters("since", "until").alias("quarter"))
    start, end = F.greatest("since", F.col("quarter") * _QUARTER), F.least("until", (F.col("quarter") + 1) * _QUARTER)
    changes = quarterly.select(
        "job_id", "quarter", F.inline(F.array(*[F.struct(t.alias("at"), F.lit(d).alias("d")) for t, d in ((start, 1), (end, -1))]))
    )
    by_quarter = Window.partitionBy("job_id", "quarter").orderBy("at")
    active = changes.groupBy("job_id", "quarter", "at").agg(F.sum("d").alias("d")).withColumn("n", F.sum("d").over(by_quarter))
    marked = active.select("job_id", "quarter", "at", "n", F.explode(F.array(F.lit(1), F.lit(2))).alias("together"))
    by_level = Window.partitionBy("job_id", "quarter", "together").orderBy("at")
    busy = F.col("n") >= F.col("together")
    turns = marked.withColumn("busy", busy).withColumn("before", F.lag("busy", 1, False).over(by_level)).where("busy != before")
    return (
        turns.withColumn("until", F.lead("at").over(by_level))
        .where("busy")
        .select(F.col("job_id").alias("other_job_id"), "quarter", "together", F.col("at").alias("since"), "until")
    )


def _numbered_until(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _block(group: Column) -> Column:
    """Where the runs of a group of jobs in a row's ``quarter`` are compared."""
    time_slice = F.pmod(F.xxhash64("quarter"), F.lit(_TIME_SLICES)).cast("int")
    return group * _TIME_SLICES + time_slice


def _job_group() -> Column:
    return F.pmod(F.xxhash64("job_id"), F.lit(_JOB_GROUPS)).cast("int")


def _meetings(spans: DataFrame, periods: DataFrame, *keys: str) -> DataFrame:
    """Each run of ``spans`` with each job that had another run at the same time, once; both sides have ``quarter`` and ``keys``."""
    a = spans.withColumn("goes_on", F.explode(
        F.when(F.col("quarter") == F.expr(f"since div {_QUARTER}"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    )).alias("a")
    # A period that goes on from the quarter before can only be met first in the quarter in which a run starts.
    b = periods.withColumn("goes_on", F.coalesce(F.col("before") == F.col("since"), F.lit(False))).alias("b")
    same = reduce(Column.__and__, [F.col(f"a.{key}") == F.col(f"b.{key}") for key in (*keys, "quarter", "goes_on")])
    overlap = (F.col("a.since") < F.col("b.until")) & (F.col("b.since") < F.col("a.until"))
    # A run meets a job first in the period that no earlier one of that job, ending after the run's start, precedes.
    first = F.coalesce(F.col("before") <= F.col("a.since"), F.lit(True))
    another = F.col("together") == F.when(F.col("a.job_id") == F.col("b.other_job_id"), 2).otherwise(1)
    return a.join(b.hint("merge"), same & overlap & first & another).select(*[f"a.{key}" for key in keys], "a.job_id", "b.other_job_id")


def _usual_meetings(spans: DataFrame, periods: DataFrame, pairs: DataFrame) -> DataFrame:
    """For the given pairs of jobs, how many runs of ``spans`` had a run of the other job at the same time."""
    a = spans.withColumn("block", _block(_job_group())).repartition("block")
    b = periods.withColumn("group", _numbered_until(_JOB_GROUPS)).withColumn("block", _block(F.col("group"))).drop("group")
    met = _meetings(a, b.repartition("block"), "block")
    wanted = pairs.select("job_id", "other_job_id", _numbered_until(_TIME_SLICES).alias("time_slice"))
    wanted = wanted.withColumn("block", _job_group() * _TIME_SLICES + F.col("time_slice")).drop("time_slice")
    counted = met.join(wanted.repartition("block").hint("shuffle_hash"), ["block", "job_id", "other_job_id"], "left_semi")
    return counted.groupBy("job_id", "other_job_id").agg(F.count(F.lit(1)).alias("overlapped_others"))


def lock_contention_pairs(runs: DataFrame, lock_code: str = "TARGET_LOCK", min_failures: int = 2) -> DataFrame:
    """Jobs with runs of another job during at least ``min_failures`` of their lock failures, and the usual share of such runs.

    Runs occupy ``[started_at, completed_at)``; those that don't complete after they start are left out.
    """
    locked = F.coalesce((F.col("status") == RUN_FAILED) & (F.col("error_code") == lock_code), F.lit(False))
    named = stored(
        runs.where(F.col("completed_at") > F.col("started_at")).select(
            F.col("job_id").alias("job_name"), locked.alias("locked"),
            F.unix_micros("started_at").alias("since"), F.unix_micros("completed_at").alias("until"),
        ),
        "run_spans",
    )
    least = max(min_failures, 1)
    # Jobs are numbered, since a number takes less room than a name in the many rows that are compared.
    totals = stored(
        named.groupBy("job_name").agg(
            count_where(F.col("locked")).alias("failures"), count_where(~F.col("locked")).alias("others")
        ).withColumn("job_id", F.monotonically_increasing_id()),
        "job_totals",
    )
    spans = named.join(totals.select("job_name", "job_id"), "job_name").drop("job_name")
    day = F.expr(f"quarter div {_QUARTERS_A_DAY}")
    periods = stored(
        with_running(busy_periods(spans), ["other_job_id", "together"], day, ["since"], latest={"before": F.col("until")}),
        "busy_periods",
    )
    enough = totals.where(F.col("failures") >= least).select("job_id")
    compared = spans.join(enough, "job_id", "left_semi").withColumn("quarter", _quarters("since", "until"))
    failures = _meetings(compared.where("locked"), periods).groupBy("job_id", "other_job_id")
    pairs = stored(
        failures.agg(F.count(F.lit(1)).alias("overlapped_failures")).where(F.col("overlapped_failures") >= least), "contending_jobs"
    )
    conf = runs.sparkSession.conf
    before = conf.get(_ALL_KEYS)
    conf.set(_ALL_KEYS, "false")  # else the rows would be dealt again, by quarter
    try:
        usual = stored(_usual_meetings(compared.where("NOT locked"), periods, pairs), "usual_meetings")
    finally:
        conf.set(_ALL_KEYS, before)
    other = totals.select(F.col("job_id").alias("other_job_id"), F.col("job_name").alias("other_name"))
    found = pairs.join(usual, ["job_id", "other_job_id"], "left").join(totals, "job_id").join(other, "other_job_id")
    return found.select(
        F.col("job_name").alias("job_id"),
        F.col("other_name").alias("other_job_id"),
        "overlapped_failures",
        (F.col("overlapped_failures") / F.col("failures")).alias("failure_share"),
        F.when(F.col("others") > 0, F.coalesce("overlapped_others", F.lit(0)) / F.col("others")).alias("usual_share"),
    )
