"""Run log: conforming reports into runs, and auditing the log itself.

The orchestrator reports a run several times (``RUNNING``, then a final
status), sometimes late, sometimes twice, sometimes without a key.  A run is
identified by its given ``run_id`` or, when none was given, by
``yyyyMMdd_<job_id>`` of its business date.  ``run_log_ingest`` keeps each
run's latest report, derives a missing status and end time, and sets aside
runs that cannot be published; ``run_log_quarantine`` lists those with the
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions import RUN_FAILED, RUN_RUNNING, RUN_SUCCESS, derived_run_id, timestamp_plus_seconds

RUN_COLUMNS = schemas.BATCH_RUNS.fieldNames()
REQUIRED_RUN_COLUMNS = (
    "run_id",
    "job_id",
    "status",
    "completed_at",
    "duration_seconds",
    "rows_read",
    "rows_written",
)
QUARANTINE_COLUMNS = ["run_id", "job_id", "business_date", "started_at", "logged_at", "reason"]

_REPORT_FIELDS = [
    "job_id",
    "business_date",
    "completed_at",
    "status",
    "failed",
    "duration_seconds",
    "rows_read",
    "rows_written",
    "error_code",
    "error_message",
]


def keyed_reports(run_log: DataFrame) -> DataFrame:
    """Every report with its run key: the given ``run_id`` or the derived date-and-job key."""
    return run_log.select(
        derived_run_id("run_id", "business_date", "job_id").alias("run_id"),
        F.col("run_id").isNull().alias("key_derived"),
        *[c for c in run_log.columns if c != "run_id"],
    )


def conform_report(df: DataFrame) -> DataFrame:
    """Derive a missing status from the ``failed`` flag and a missing end from start plus duration."""
    status = F.coalesce(
        F.col("status"),
        F.when(F.col("failed"), F.lit(RUN_FAILED)).when(~F.col("failed"), F.lit(RUN_SUCCESS)),
    )
    completed = F.coalesce(F.col("completed_at"), timestamp_plus_seconds("started_at", "duration_seconds"))
    return df.withColumn("status", status).withColumn("completed_at", completed)


def rejection_reason() -> F.Column:
    """Why a conformed latest report cannot be published as a run (NULL when it can)."""
    missing = F.greatest(*[F.col(c).isNull() for c in REQUIRED_RUN_COLUMNS])
    return F.when(F.col("status") == RUN_RUNNING, F.lit("unfinished")).when(missing, F.lit("missing_value"))


def latest_raw_reports(
    keyed: DataFrame, with_messages: bool = True, prefer: tuple[str, ...] = (), per: tuple[str, ...] = ()
) -> DataFrame:
    """Each keyed run's latest report as logged (greatest ``logged_at``, then ``started_at``).

    With columns ``per``, the latest one for each of their values.

    ``keyed`` holds reports with their run key (see :func:`keyed_reports`), or
    rows of this function's own output: the choice is a ``max`` over a struct
    led by (logged_at, started_at), which is associative, so merging stored
    latest reports with new ones gives the same result as one pass over all
    reports.  Reports are dealt out by run before they are compared: most runs have
    only one or two, so comparing them first as well would sort the whole log twice,
    the first time in tasks as large as the files.  Remaining
    ties are broken by the greatest value of the columns ``prefer``, then by the
    other columns, which makes reruns reproducible.

    ``error_message`` is the last field of the ordering, so leaving it out
    (``with_messages=False``) selects a report that agrees on every other
    field, while the shuffle no longer carries multi-kilobyte traces.
    """
    fields = _REPORT_FIELDS if with_messages else _REPORT_FIELDS[:-1]
    latest = F.max(F.struct("logged_at", "started_at", *prefer, *fields)).alias("r")
    by_run = keyed.where(F.col("run_id").isNotNull()).repartition("run_id").groupBy("run_id", *per)
    return by_run.agg(latest).select("run_id", *per, "r.*").drop(*prefer)


def publishable(latest_raw: DataFrame) -> DataFrame:
    """Conform latest reports and add ``reason``: NULL when the run can be published."""
    return conform_report(latest_raw).withColumn("reason", rejection_reason())


def latest_reports(run_log: DataFrame, with_messages: bool = True) -> DataFrame:
    """Each keyed run's latest report, conformed, with ``reason`` (NULL for publishable runs)."""
    return publishable(latest_raw_reports(keyed_reports(run_log), with_messages))


def run_log_ingest(run_log: DataFrame, with_messages: bool = True) -> DataFrame:
    """The ``batch_runs`` table: one conformed row per finished, complete run.

    Status spelling, case and blanks are kept as reported; only the exact
    values count as success or failure downstream.  With
    ``with_messages=False`` the ``error_message`` column is left out (same
    rows otherwise), for jobs that never read it.
    """
    columns = RUN_COLUMNS if with_messages else [c for c in RUN_COLUMNS if c != "error_message"]
    return latest_reports(run_log, with_messages).where(F.col("reason").isNull()).select(*columns)


def unkeyed_reports(run_log: DataFrame) -> DataFrame:
    """The distinct reports that have no run key even after derivation, with the reason ``missing_key``."""
    unkeyed = keyed_reports(run_log).where(F.col("run_id").isNull()).drop("key_derived").distinct()
    return unkeyed.withColumn("reason", F.lit("missing_key"))


def run_log_quarantine(run_log: DataFrame) -> DataFrame:
    """Reports that cannot become runs, with the reason.

    ``missing_key``: a distinct report with no run key even after derivation;
    ``unfinished``: the run's latest report is still ``RUNNING``;
    ``missing_value``: the latest report lacks a required value after
    derivation.  Superseded older reports are not rejected.
    """
    rejected = latest_reports(run_log, with_messages=False).where(F.col("reason").isNotNull())
    return unkeyed_reports(run_log).select(*QUARANTINE_COLUMNS).unionByName(rejected.select(*QUARANTINE_COLUMNS))


def run_id_collisions(run_log: DataFrame) -> DataFrame:
    """Run keys shared by reports of different runs (different ``started_at``)."""
    return (
        keyed_reports(run_log)
        .where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.bool_and("key_derived").alias("derived"),
            F.count_distinct("started_at").alias("distinct_starts"),
            F.count(F.lit(1)).alias("reports"),
        )
        .where(F.col("distinct_starts") > 1)
    )


def late_run_reports(run_log: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per business date: final reports, how many reached the log late, and the largest lag.

    A report is final unless its status is exactly ``RUNNING``.  Its lag runs
    from the run's end (reported, else start plus duration) to ``logged_at``.
    Exact repeated rows count once.
    """
    end = F.coalesce(F.col("completed_at"), timestamp_plus_seconds("started_at", "duration_seconds"))
    reports = run_log.distinct().select(
        "business_date", "status", (F.unix_micros("logged_at") - F.unix_micros(end)).alias("lag_micros")
    )
    finals = reports.where(F.coalesce(F.col("status") != RUN_RUNNING, F.lit(True))).where("lag_micros IS NOT NULL")
    hour = 3_600_000_000
    return finals.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("final_reports"),
        F.count(F.when(F.col("lag_micros") > late_after_hours * hour, 1)).alias("late_reports"),
        F.floor(F.max("lag_micros") / hour).cast("long").alias("max_lag_hours"),
    )
