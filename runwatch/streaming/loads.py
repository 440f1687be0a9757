"""Streaming load checks: measure each run's booking load while its rows stream in, and judge it once it is complete.

Loaded (target) rows, extracted (source) rows and run reports arrive as three
streams, tagged and unioned into one.  Every micro-batch is reduced to
additive partial counts -- per run, and per (run, booking key) for the
uniqueness check -- written into tables partitioned by the micro-batch's
epoch id.  A replayed epoch therefore rewrites its own partition instead of
adding to the counts.  From time to time the counts of earlier epochs are summed
into one table, so readers need not open a folder per epoch.

A run's load is complete once a report says that the run is no longer running.  Only
then are its verdicts published: one row per rule.  Booking rows that still
follow revise them.  When all streams have ended, the other runs are judged too.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.functions import (
    ACCEPTED_BOOKING_STATUSES,
    CHECK_ACCEPTED_VALUES,
    CHECK_FOREIGN_KEY,
    CHECK_KEY_NOT_NULL,
    CHECK_KEY_UNIQUE,
    CHECK_NAMES,
    CHECK_ROW_COUNT,
    RUN_RUNNING,
    count_where,
)
from runwatch.operators import quality
from runwatch.sources.tables import complete_folders

_COUNTS = ("loaded_rows", "extract_rows", "null_keys", "bad_status", "unknown_fk", "final_reports")
RUN_PART_SCHEMA = "run_id STRING, " + ", ".join(f"{name} BIGINT" for name in _COUNTS) + ", epoch BIGINT"
KEY_PART_SCHEMA = "run_id STRING, booking_id BIGINT, n BIGINT, epoch BIGINT"


def read_load_streams(spark: SparkSession, loads_source: str, extract_source: str, reports_source: str) -> DataFrame:
    """Loaded rows, extracted rows and run reports as one stream, tagged by ``origin``."""
    loads = spark.readStream.schema(schemas.BOOKING_LOADS).parquet(loads_source).select(
        F.lit("load").alias("origin"), "run_id", "booking_id", "provider_id", F.col("booking_status").alias("status")
    )
    extract = spark.readStream.schema(schemas.BOOKING_EXTRACT).parquet(extract_source)
    reports = spark.readStream.schema(schemas.RUN_LOG).parquet(reports_source).where("run_id IS NOT NULL")
    return loads.unionByName(
        extract.select(F.lit("extract").alias("origin"), "run_id"), allowMissingColumns=True
    ).unionByName(reports.select(F.lit("report").alias("origin"), "run_id", "status"), allowMissingColumns=True)


class LoadCheckTables:
    """Folders of the partial-count tables under ``base``, and of their sums over earlier epochs."""

    def __init__(self, base: str):
        self.base = base.rstrip("/")
        self.run_parts = f"{self.base}/run_parts"
        self.key_parts = f"{self.base}/key_parts"


def _write_epoch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)


def _counts(spark: SparkSession, parts: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The sums per ``keys`` of all partial counts, or of those of epochs ``before`` the given one."""
    summed = complete_folders(spark, f"{parts}_summed")
    stored = spark.read.schema(schema).parquet(parts)
    if summed:
        stored = stored.where(F.col("epoch") >= int(summed[-1].rpartition("/")[2].partition("-")[0]))
    if before is not None:
        stored = stored.where(F.col("epoch") < before)
    if summed:
        stored = stored.drop("epoch").unionByName(spark.read.schema(schema).parquet(summed[-1]).drop("epoch"))
    counts = [name for name in stored.columns if name not in (*keys, "epoch")]
    return stored.groupBy(*keys).agg(*[F.sum(name).cast("long").alias(name) for name in counts])


def _sum_earlier_epochs(spark: SparkSession, parts: str, schema: str, keys: Sequence[str], epoch: int) -> None:
    """Store the sums over all epochs before ``epoch`` in a new folder that starts with its number."""
    _counts(spark, parts, schema, keys, before=epoch).write.parquet(f"{parts}_summed/{epoch:012d}-{uuid.uuid4().hex}")


def start_load_check_stream(
    rows: DataFrame,
    registry: DataFrame,
    tables: LoadCheckTables,
    checkpoint: str,
    accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
    trigger: dict | None = None,
    sum_every: int = 100,
) -> StreamingQuery:
    """Start the stream that turns every micro-batch into epoch-partitioned partial counts.

    Every ``sum_every`` epochs, the counts of all earlier ones are summed.
    """
    is_load, is_extract = F.col("origin") == "load", F.col("origin") == "extract"

    def process(batch: DataFrame, epoch_id: int) -> None:
        loads = batch.where(is_load)
        flagged = quality.flag_unknown_keys(batch, registry, "provider_id")
        final = (F.col("origin") == "report") & ~F.col("status").eqNullSafe(RUN_RUNNING)
        per_run = flagged.groupBy("run_id").agg(
            count_where(is_load).alias("loaded_rows"),
            count_where(is_extract).alias("extract_rows"),
            count_where(is_load & F.col("booking_id").isNull()).alias("null_keys"),
            count_where(is_load & quality.not_accepted("status", accepted)).alias("bad_status"),
            count_where(is_load & F.coalesce(F.col("_unknown"), F.lit(False))).alias("unknown_fk"),
            count_where(final).alias("final_reports"),
        )
        keys = loads.where(F.col("booking_id").isNotNull()).groupBy("run_id", "booking_id").agg(
            F.count(F.lit(1)).alias("n")
        )
        epoch = F.lit(epoch_id).cast("long")
        _write_epoch(per_run.withColumn("epoch", epoch), tables.run_parts)
        _write_epoch(keys.withColumn("epoch", epoch), tables.key_parts)
        if epoch_id and epoch_id % sum_every == 0:
            session = batch.sparkSession
            _sum_earlier_epochs(session, tables.run_parts, RUN_PART_SCHEMA, ["run_id"], epoch_id)
            _sum_earlier_epochs(session, tables.key_parts, KEY_PART_SCHEMA, ["run_id", "booking_id"], epoch_id)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_load_verdicts(spark: SparkSession, tables: LoadCheckTables, rules: DataFrame, ended: bool = False) -> DataFrame:
    """One row per rule for every run whose load is complete, over everything streamed so far.

    ``ended`` says that all streams have been read to the end, which completes every load.
    """
    totals = _counts(spark, tables.run_parts, RUN_PART_SCHEMA, ["run_id"])
    totals = totals.where(F.col("loaded_rows") + F.col("extract_rows") > 0)
    if not ended:
        totals = totals.where(F.col("final_reports") > 0)
    surplus = (
        _counts(spark, tables.key_parts, KEY_PART_SCHEMA, ["run_id", "booking_id"])
        .groupBy("run_id")
        .agg(F.sum(F.col("n") - 1).cast("long").alias(CHECK_KEY_UNIQUE))
    )
    wide = totals.join(surplus, "run_id", "left").select(
        "run_id",
        F.col("null_keys").alias(CHECK_KEY_NOT_NULL),
        F.coalesce(F.col(CHECK_KEY_UNIQUE), F.lit(0).cast("long")).alias(CHECK_KEY_UNIQUE),
        F.col("bad_status").alias(CHECK_ACCEPTED_VALUES),
        F.abs(F.col("extract_rows") - F.col("loaded_rows")).alias(CHECK_ROW_COUNT),
        F.col("unknown_fk").alias(CHECK_FOREIGN_KEY),
    )
    long = wide.unpivot(["run_id"], list(CHECK_NAMES), "check_name", "failed_records").join(
        rules.select("check_name").distinct(), "check_name"
    )
    return quality.check_verdict(long, rules).select(
        "run_id", "check_name", "failed_records", "threshold_failed_records", "status"
    )
