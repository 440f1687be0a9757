"""Comparing what a job's schedule demands with the runs that reached the log.

A schedule has five fields separated by white space: minute, hour, day of month,
month and day of week (0 and 7 are Sunday), in UTC.  A field is a list of ``*``,
numbers and ranges, separated by commas; ``*`` and ranges may carry a step, as in
``*/5``.  If neither day field is ``*``, a date that matches one of them is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fields of a schedule in order, with their lowest and highest value.
FIELDS = {"minute": (0, 59), "hour": (0, 23), "day": (1, 31), "month": (1, 12), "weekday": (0, 7)}
_TERM = r"^([0-9]+)(?:-([0-9]+)(?:/([0-9]+))?)?$"


def field_values(field: Column, low: int, high: int) -> Column:
    """All values that a schedule field names, or NULL when it cannot be read or leaves the range."""

    def term(text: Column) -> Column:
        text = F.regexp_replace(text, r"^\*(?=/|$)", f"{low}-{high}")
        first, last, step = (F.regexp_extract(text, _TERM, group).try_cast("int") for group in (1, 2, 3))
        single = F.regexp_extract(text, _TERM, 2) == ""
        stepless = F.regexp_extract(text, _TERM, 3) == ""
        return F.struct(
            first.alias("first"),
            F.when(single, first).otherwise(last).alias("last"),
            F.when(stepless, F.lit(1)).otherwise(F.nullif(step, F.lit(0))).alias("step"),
        )

    terms = F.transform(F.split(field, ","), term)
    readable = F.forall(
        terms,
        lambda t: F.coalesce(
            (t["first"] >= low) & (t["first"] <= t["last"]) & (t["last"] <= high) & (t["step"] >= 1), F.lit(False)
        ),
    )
    named = F.filter(
        F.sequence(F.lit(low), F.lit(high)),
        lambda v: F.exists(
            terms, lambda t: (v >= t["first"]) & (v <= t["last"]) & (F.pmod(v - t["first"], t["step"]) == 0)
        ),
    )
    return F.when(readable, named)


def read_schedules(jobs: DataFrame) -> DataFrame:
    """``job_id``, ``schedule_cron`` and an array of values per field; all arrays are NULL if one field is unreadable."""
    fields = F.split(F.regexp_replace("schedule_cron", r"^\s+|\s+$", ""), r"\s+")
    parts = jobs.select("job_id", "schedule_cron", fields.alias("_fields"))
    values = {
        name: field_values(F.get("_fields", F.lit(i)), low, high) for i, (name, (low, high)) in enumerate(FIELDS.items())
    }
    read = parts.select("*", *[v.alias(name) for name, v in values.items()])
    readable = (F.size("_fields") == len(FIELDS)) & F.least(*[F.col(name).isNotNull() for name in FIELDS])
    either_day = (F.get("_fields", F.lit(2)) != "*") & (F.get("_fields", F.lit(4)) != "*")
    return read.select(
        "job_id", "schedule_cron", *[F.when(readable, F.col(name)).alias(name) for name in FIELDS],
        F.when(readable, either_day).alias("either_day"),
    )


def unreadable_schedules(jobs: DataFrame) -> DataFrame:
    """Jobs whose schedule cannot be read, with the reason."""
    unread = read_schedules(jobs).where(F.col("minute").isNull())
    return unread.select("job_id", "schedule_cron", F.lit("unreadable_schedule").alias("reason"))


def missed_scheduled_runs(runs: DataFrame, jobs: DataFrame, job_catalog: DataFrame) -> DataFrame:
    """Dates on which a job has fewer runs than its schedule demands.

    Dates run from the first to the last business date of all runs, for each job
    from the day of its earliest catalog revision.  Runs are counted per job and
    date before they meet the schedule, so a busy job is never gathered.  Jobs
    with an unreadable schedule are left out; see :func:`unreadable_schedules`.
    """
    known_since = job_catalog.groupBy("job_id").agg(F.to_date(F.min("updated_at")).alias("known_since"))
    actual = runs.groupBy("job_id", "business_date").agg(F.count(F.lit(1)).alias("actual_runs"))
    period = actual.agg(F.min("business_date").alias("first"), F.max("business_date").alias("last"))
    scheduled = (
        read_schedules(jobs).where(F.col("minute").isNotNull()).join(known_since, "job_id")
        .join(F.broadcast(period), F.col("known_since") <= F.col("last"))  # one row
        .withColumn("business_date", F.explode(F.sequence(F.greatest("known_since", "first"), F.col("last"))))
    )
    on_day = F.array_contains("day", F.dayofmonth("business_date"))
    weekday = F.dayofweek("business_date") - 1
    on_weekday = F.array_contains("weekday", weekday) | ((weekday == 0) & F.array_contains("weekday", F.lit(7)))
    due = scheduled.where(F.array_contains("month", F.month("business_date"))).where(
        F.when(F.col("either_day"), on_day | on_weekday).otherwise(on_day & on_weekday)
    )
    compared = due.join(actual, ["job_id", "business_date"], "left").select(
        "job_id",
        "business_date",
        (F.size("minute") * F.size("hour")).cast("long").alias("scheduled_runs"),
        F.coalesce("actual_runs", F.lit(0)).cast("long").alias("actual_runs"),
    )
    missed = F.col("scheduled_runs") - F.col("actual_runs")
    return compared.where(missed > 0).withColumn("missed_runs", missed)
