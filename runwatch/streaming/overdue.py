"""Alerts on runs that are still unfinished when their job's runtime limit passes.

A streaming aggregation keeps two things per run: its opening report and the first report
with another status.  Runs whose limit hasn't passed yet are carried from one micro-batch to
the next, and the log's own clock, the newest ``logged_at``, decides when they are overdue, so an
alert needs no further report of its run.  State, open runs and delivered alerts are saved
with the stream's progress: a restart neither loses nor repeats an alert.

Reports should arrive in the order of ``logged_at``: a late one cannot withdraw an alert.  The
state lives in RocksDB on the executors' disks.  The state of a finished run stays, since a
late ``RUNNING`` report must not open that run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.functions import RUN_RUNNING, timestamp_plus_seconds
from runwatch.operators.runs import keyed_reports
from runwatch.streaming.epochs import read_epoch, read_epochs, write_epoch

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERT_SCHEMA = (
    "run_id STRING, job_id STRING, business_date DATE, started_at TIMESTAMP, sla_minutes BIGINT, alert_at TIMESTAMP"
)


def run_openings(reports: DataFrame) -> DataFrame:
    """Per run, its first ``RUNNING`` report, when another status was first logged, and its newest report's instant."""
    fields = ("started_at", "job_id", "business_date")
    # Missing values sort last.
    order = [column for name in fields for column in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    running = F.coalesce(F.col("status") == RUN_RUNNING, F.lit(False))
    # Reports without a run key count as one run here, since they move the clock too.
    return keyed_reports(reports).where(F.col("logged_at").isNotNull()).groupBy("run_id").agg(
        F.min(F.when(running, F.struct("logged_at", *order))).alias("opening"),
        F.min(F.when(~running, F.col("logged_at"))).alias("answered_at"),
        F.max("logged_at").alias("newest_at"),
    )


def unanswered_runs(openings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs of known jobs without another status by ``alert_at``, when they become overdue.

    That is the opening report's start plus the job's SLA, but not before that report is logged.
    """
    opened = openings.where("run_id IS NOT NULL AND opening IS NOT NULL").select("run_id", "answered_at", "opening.*")
    limit = timestamp_plus_seconds(F.coalesce("started_at", "logged_at"), F.col("sla_minutes") * 60)
    due = opened.join(jobs.select("job_id", "sla_minutes"), "job_id").withColumn("alert_at", F.greatest("logged_at", limit))
    unanswered = due.where(F.col("answered_at").isNull() | (F.col("answered_at") > F.col("alert_at")))
    return unanswered.select("run_id", "job_id", "business_date", "started_at", "sla_minutes", "alert_at")


def start_overdue_run_stream(
    reports: DataFrame, jobs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream that adds alerts to the table at ``path``, each exactly once.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is available, then stop).
    """
    spark = reports.sparkSession
    open_runs = f"{checkpoint}/open_runs"

    def process(batch: DataFrame, epoch_id: int) -> None:
        # Stored first: each use of ``batch`` would run the aggregation over its state again.
        write_epoch(batch, f"{checkpoint}/changed_runs", epoch_id)
        changed = read_epoch(spark, f"{checkpoint}/changed_runs", epoch_id, batch.schema)
        waiting = read_epoch(spark, open_runs, epoch_id - 1, ALERT_SCHEMA).join(changed, "run_id", "left_anti")
        unanswered = unanswered_runs(changed, jobs).unionByName(waiting)
        clock = changed.agg(F.max("newest_at").alias("clock"))
        timed = unanswered.join(F.broadcast(clock)).withColumn("overdue", F.coalesce(F.col("alert_at") <= F.col("clock"), F.lit(False)))
        write_epoch(timed.where(~F.col("overdue")).drop("clock", "overdue"), open_runs, epoch_id)
        alerted = read_epochs(spark, path, ALERT_SCHEMA, before=epoch_id)
        overdue = timed.where("overdue").drop("clock", "overdue").join(alerted, "run_id", "left_anti")
        write_epoch(overdue, path, epoch_id)

    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)  # the query keeps the settings that it starts with
    try:
        writer = run_openings(reports).writeStream.outputMode("update").foreachBatch(process)
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(_STORE, before)


def read_overdue_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts delivered so far."""
    return read_epochs(spark, path, ALERT_SCHEMA)
