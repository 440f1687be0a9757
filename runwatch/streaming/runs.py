"""Streaming maintenance of batch_runs and of the marts and alerts built from run reports.

Every micro-batch is merged into the run store (latest raw report per run key,
partitioned by business date; see ``runwatch.plans.incremental``) under the
micro-batch's epoch id, which the store records, so a replayed epoch is not
merged twice.  Derived tables are then recomputed only for the business
dates the micro-batch touched:

* the daily health mart is partitioned by business date and those partitions
  are replaced in place (a date left without runs keeps a zero row, hidden on
  read);
* incident patterns and hourly failure rates keep per-date partial aggregates,
  replaced the same way, and are summed on read.

The dates that a micro-batch touches are looked up once, for the merge and for the
derived tables.  The store's index keeps every date that a run was ever reported for,
so a replay after a crash still renews the date that a run has moved away from.

Alerts (SLA breaches, critical failures) are appended at most once per run:
each micro-batch keeps its earliest qualifying report per run and drops runs
already present in the alert table, whatever their business date.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions import RUN_FAILED, count_where, ratio_half_up, sla_breached
from runwatch.operators import health, incidents, runs
from runwatch.plans import incremental
from runwatch.sources.tables import path_exists
from runwatch.sources.upsert import LatestRowStore

CRITICAL_LEVELS = ("high", "critical")


def read_run_report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run reports arriving as Parquet files under ``source``, read as a stream under the declared schema."""
    reader = spark.readStream.schema(schemas.RUN_LOG).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _overwrite_dates(df: DataFrame, path: str) -> None:
    (
        df.hint("rebalance", "business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _touched_dates(store: LatestRowStore, batch: DataFrame) -> list[dt.date | None]:
    """Business dates a micro-batch changes: its own, plus the stored dates of runs it moves elsewhere."""
    previous = store.partitions_of(runs.keyed_reports(batch).where(F.col("run_id").isNotNull()))
    return [row[0] for row in batch.select("business_date").union(previous).distinct().collect()]


class RunStreamTables:
    """Folders of the tables a run-report stream maintains under ``base``."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.store = f"{self.base}/run_store"
        self.quarantine = f"{self.base}/quarantine"
        self.mart = f"{self.base}/mart_daily_job_health"
        self.pattern_parts = f"{self.base}/incident_pattern_parts"
        self.hourly_parts = f"{self.base}/hourly_parts"
        self.sla_alerts = f"{self.base}/sla_alerts"
        self.critical_alerts = f"{self.base}/critical_failures"


def _quarantine_batch(batch: DataFrame, store: LatestRowStore, epoch_id: int, path: str) -> None:
    """Rejected reports of this micro-batch, rewritten per epoch so a replay overwrites instead of appending."""
    keyed = runs.keyed_reports(batch)
    unkeyed = keyed.where(F.col("run_id").isNull()).select(
        *runs.QUARANTINE_COLUMNS[:-1], F.lit("missing_key").alias("reason")
    )
    rejected = incremental.rejected_runs_of(store, keyed.where(F.col("run_id").isNotNull()))
    (
        unkeyed.unionByName(rejected)
        .withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def start_run_log_stream(
    reports: DataFrame,
    tables: RunStreamTables,
    checkpoint: str,
    jobs: DataFrame | None = None,
    maintain: tuple[str, ...] = ("quarantine",),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream: merge every micro-batch into the run store and maintain the listed tables.

    ``maintain`` may name ``quarantine``, ``mart`` (needs ``jobs``),
    ``incident_patterns``, ``hourly``, ``sla_alerts`` and ``critical_alerts``
    (both need ``jobs``).  ``trigger``
    is passed to ``DataStreamWriter.trigger`` (default: process what is
    available, then stop).
    """
    spark = reports.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        store = incremental.run_report_store(spark, tables.store)
        batch_id = f"epoch-{epoch_id}"
        if "sla_alerts" in maintain:
            _append_alerts(spark, _sla_alert_candidates(batch, jobs), tables.sla_alerts, ALERT_SCHEMA)
        if "critical_alerts" in maintain:
            _append_alerts(spark, _critical_candidates(batch, jobs), tables.critical_alerts, CRITICAL_SCHEMA)
        derived = {"mart", "incident_patterns", "hourly"} & set(maintain)
        days = _touched_dates(store, batch) if derived else None
        incremental.merge_run_reports(store, batch, batch_id, days)
        if "quarantine" in maintain:
            _quarantine_batch(batch, store, epoch_id, tables.quarantine)
        if derived:
            # As an Arrow table, the dates need no Python workers.
            dates = spark.createDataFrame(pa.table({"business_date": pa.array(days, pa.date32())}))
            touched = incremental.published_runs_of(store, days)
            if len(derived) > 1:
                # Several tables share the runs; a single one reads just the columns that it needs, once.
                touched.persist()
            if "mart" in maintain:
                _overwrite_dates(_mart_rows(touched, jobs, dates), tables.mart)
            if "incident_patterns" in maintain:
                _overwrite_dates(_pattern_parts(touched, dates), tables.pattern_parts)
            if "hourly" in maintain:
                _overwrite_dates(_hourly_parts(touched, dates), tables.hourly_parts)
            if len(derived) > 1:
                touched.unpersist()
        batch.unpersist()

    writer = reports.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---- mart ------------------------------------------------------------------------------

MART_COLUMNS = schemas.MART_DAILY_JOB_HEALTH.fieldNames()


def _mart_rows(touched: DataFrame, jobs: DataFrame, dates: DataFrame) -> DataFrame:
    """Mart rows of the touched dates; a date left without catalogued runs gets a zero row."""
    rows = dates.join(health.daily_job_health(touched, jobs), "business_date", "left")
    return rows.fillna(0, ["total_runs", "successful_runs", "failed_runs", "sla_breaches"]).select(*MART_COLUMNS)


def read_stream_mart(spark: SparkSession, tables: RunStreamTables) -> DataFrame:
    """The daily health mart maintained by the stream."""
    mart = spark.read.schema(schemas.ddl(schemas.MART_DAILY_JOB_HEALTH)).parquet(tables.mart)
    return mart.where(F.col("total_runs") > 0).select(*MART_COLUMNS)


# ---- incident patterns ------------------------------------------------------------------

PATTERN_PART_SCHEMA = (
    "error_code STRING, job_id STRING, n BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, business_date DATE"
)


def _pattern_parts(touched: DataFrame, dates: DataFrame) -> DataFrame:
    """Per touched date: coded failures per (code, job), and an empty row that replaces the date even if it has none."""
    parts = (
        incidents.coded_failures(touched)
        .groupBy("business_date", "error_code", "job_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
    return parts.unionByName(dates.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)


def read_stream_patterns(spark: SparkSession, tables: RunStreamTables, playbook: DataFrame, min_occurrences: int = 2) -> DataFrame:
    """Incident patterns over everything the stream has merged: per-date parts summed per code."""
    parts = spark.read.schema(PATTERN_PART_SCHEMA).parquet(tables.pattern_parts).where(F.col("n") > 0)
    patterns = (
        parts.groupBy("error_code")
        .agg(
            F.sum("n").cast("long").alias("occurrences"),
            F.count_distinct("job_id").alias("affected_jobs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("occurrences") >= min_occurrences)
    )
    return incidents.attach_advice(patterns, playbook).select(*incidents.PATTERN_COLUMNS)


# ---- hourly failure rate --------------------------------------------------------------------

HOURLY_PART_SCHEMA = "window_start TIMESTAMP, runs BIGINT, failed_runs BIGINT, business_date DATE"


def _hourly_parts(touched: DataFrame, dates: DataFrame) -> DataFrame:
    """Per touched date: runs and failures per one-hour window of start time, and an empty row that replaces the date."""
    parts = touched.groupBy("business_date", F.window("started_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("runs"), count_where(F.col("status") == RUN_FAILED).alias("failed_runs")
    )
    return parts.unionByName(dates.withColumn("runs", F.lit(0).cast("long")), allowMissingColumns=True)


def read_stream_hourly(spark: SparkSession, tables: RunStreamTables) -> DataFrame:
    """Failure rate per UTC hour of run start over everything the stream has merged."""
    parts = spark.read.schema(HOURLY_PART_SCHEMA).parquet(tables.hourly_parts).where(F.col("runs") > 0)
    hourly = parts.groupBy("window_start").agg(
        F.sum("runs").cast("long").alias("runs"), F.sum("failed_runs").cast("long").alias("failed_runs")
    )
    return hourly.withColumn("failure_rate", ratio_half_up(F.col("failed_runs") * 100, F.col("runs")))


# ---- alerts ------------------------------------------------------------------------------------

ALERT_SCHEMA = (
    "run_id STRING, job_id STRING, duration_seconds BIGINT, sla_minutes BIGINT, over_seconds BIGINT, "
    "first_seen_at TIMESTAMP, business_date DATE"
)
CRITICAL_SCHEMA = (
    "run_id STRING, job_id STRING, job_name STRING, criticality STRING, error_code STRING, "
    "error_message STRING, notified_at TIMESTAMP, business_date DATE"
)


def _earliest_per_run(df: DataFrame, fields: list[str]) -> DataFrame:
    first = F.min(F.struct("logged_at", "business_date", *fields)).alias("f")
    return df.groupBy("run_id").agg(first).select("run_id", "f.*")


def _sla_alert_candidates(batch: DataFrame, jobs: DataFrame) -> DataFrame:
    keyed = runs.keyed_reports(batch).where(F.col("run_id").isNotNull() & F.col("duration_seconds").isNotNull())
    breaching = keyed.join(jobs.select("job_id", "sla_minutes"), "job_id").where(
        sla_breached("duration_seconds", "sla_minutes")
    )
    first = _earliest_per_run(breaching, ["job_id", "duration_seconds", "sla_minutes"])
    return first.select(
        "run_id",
        "job_id",
        "duration_seconds",
        "sla_minutes",
        (F.col("duration_seconds") - F.col("sla_minutes") * 60).alias("over_seconds"),
        F.col("logged_at").alias("first_seen_at"),
        "business_date",
    )


def _critical_candidates(batch: DataFrame, jobs: DataFrame) -> DataFrame:
    keyed = runs.keyed_reports(batch).where(F.col("run_id").isNotNull() & (F.col("status") == RUN_FAILED))
    critical = jobs.where(F.col("criticality").isin(list(CRITICAL_LEVELS))).select("job_id", "job_name", "criticality")
    failed = keyed.join(critical, "job_id")
    first = _earliest_per_run(failed, ["job_id", "job_name", "criticality", "error_code", "error_message"])
    return first.select(
        "run_id",
        "job_id",
        "job_name",
        "criticality",
        "error_code",
        "error_message",
        F.col("logged_at").alias("notified_at"),
        "business_date",
    )


def _append_alerts(spark: SparkSession, candidates: DataFrame, path: str, schema: str) -> None:
    """Append candidates whose run has no alert yet."""
    seen = _read_or_empty(spark, path, schema).select("run_id")
    fresh = candidates.join(seen, "run_id", "left_anti").hint("rebalance", "business_date")
    fresh.write.mode("append").partitionBy("business_date").parquet(path)


def read_alerts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The alerts delivered so far."""
    return _read_or_empty(spark, path, schema)
