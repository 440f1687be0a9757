"""Dates on which a job became lastingly slower or faster.

A job's history is split where two levels describe its (logarithmic) durations best, and the
parts are searched again, until no split separates clearly different medians.  All jobs and
parts are searched at once, so the number of rounds is that of nested shifts.  Runs are first
counted by job, date and duration; a busy job then weighs no more than its dates and distinct
durations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.functions import RUN_SUCCESS
from runwatch.operators.statistics import _lower_median
from runwatch.sources.tables import checkpointed

#: Sums of squares that differ relatively by no more than this are equal but for rounding.
_EQUAL = 1e-9
_STRETCH = ["job_id", "since"]


def best_splits(counted: DataFrame, min_runs: int) -> DataFrame:
    """Per stretch, the earliest date that splits it with the smallest squared error, if each side has ``min_runs`` runs."""
    x = F.log1p("duration_seconds")
    daily = counted.groupBy(*_STRETCH, "business_date").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * x).alias("s"), F.sum(F.col("c") * x * x).alias("q")
    )
    stretch = Window.partitionBy(*_STRETCH)
    earlier = stretch.orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = daily.select(
        *_STRETCH, "business_date",
        *[F.sum(c).over(earlier).alias(f"{c}_before") for c in "nsq"], *[F.sum(c).over(stretch).alias(c) for c in "nsq"],
    ).where((F.col("n_before") >= min_runs) & (F.col("n") - F.col("n_before") >= min_runs))
    before = F.col("s_before") * F.col("s_before") / F.col("n_before")
    s_after = F.col("s") - F.col("s_before")
    after = s_after * s_after / (F.col("n") - F.col("n_before"))
    errors = sides.select(*_STRETCH, "business_date", F.greatest(F.col("q") - before - after, F.lit(0.0)).alias("error"))
    best = errors.withColumn("best", F.min("error").over(stretch)).where(F.col("error") <= F.col("best") * (1 + _EQUAL))
    return best.groupBy(*_STRETCH).agg(F.min("business_date").alias("shifted_on"))


def runtime_shift_dates(runs: DataFrame, min_runs: int = 20, factor: float = 1.25) -> DataFrame:
    """Per job and lasting shift of its successful runs' durations: the date and the median seconds before and after.

    Each side of a shift has at least ``min_runs`` runs, and the higher median is at least ``factor`` times the lower.
    """
    usable = runs.where((F.col("status") == RUN_SUCCESS) & (F.col("duration_seconds") >= 0))
    counted = usable.groupBy("job_id", "business_date", "duration_seconds").agg(F.count(F.lit(1)).alias("c"))
    # A stretch is named after the shift that it begins with.
    searched = checkpointed(counted.withColumn("since", F.to_date(F.lit("0001-01-01"))))
    rounds = []
    while not rounds or not searched.isEmpty():
        split = searched.join(best_splits(searched, min_runs), _STRETCH)
        split = split.withColumn("after", F.col("business_date") >= F.col("shifted_on"))
        keys = (*_STRETCH, "shifted_on", "after")
        sides = split.groupBy(*keys, "duration_seconds").agg(F.sum("c").alias("c"))
        medians = _lower_median(sides, "duration_seconds", keys).groupBy(*_STRETCH, "shifted_on").agg(
            F.max(F.when(~F.col("after"), F.col("median"))).alias("before_seconds"),
            F.max(F.when(F.col("after"), F.col("median"))).alias("after_seconds"),
        )
        low, high = F.least("before_seconds", "after_seconds"), F.greatest("before_seconds", "after_seconds")
        shifts = checkpointed(medians.where((low != high) & (high >= low * factor)))
        rounds.append(shifts)
        since = F.when(F.col("business_date") >= F.col("shifted_on"), F.col("shifted_on")).otherwise(F.col("since"))
        halves = searched.join(shifts.select(*_STRETCH, "shifted_on"), _STRETCH)
        searched = checkpointed(halves.withColumn("since", since).select(*searched.columns))
    return reduce(DataFrame.unionByName, rounds).select("job_id", "shifted_on", "before_seconds", "after_seconds")
