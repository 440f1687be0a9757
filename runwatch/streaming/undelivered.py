"""Alerts on extracted booking rows that do not reach the target in time.

Extracted and loaded rows arrive as one stream, tagged by their origin, so that both move
one clock: the newest instant of either.  An outage of all loads therefore does not hold up
the alerts.  Each micro-batch joins extracted rows with loads and carries on to the next one what may
still find its match: extracted rows whose limit hasn't passed, and the loads of the last ``limit``.
These rows, the clock and the delivered alerts are saved per micro-batch: a restart neither loses nor
repeats an alert.

Rows must arrive in the order of their instants: those older than the newest one of the
micro-batch before are dropped.  Rows without a run or booking are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch import schemas
from runwatch.streaming.epochs import read_epoch, read_epochs, write_epoch

_ROW = "run_id STRING, booking_id BIGINT, provider_id BIGINT, source_system STRING, at BIGINT, is_extract BOOLEAN"
_KEY = ["run_id", "booking_id"]
ALERT_SCHEMA = (
    "run_id STRING, booking_id BIGINT, provider_id BIGINT, source_system STRING, extracted_at TIMESTAMP, alert_at TIMESTAMP"
)


def read_delivery_streams(spark: SparkSession, loads_source: str, extract_source: str) -> DataFrame:
    """Extracted and loaded rows as one stream with the instant ``at``; only extracted rows have a source system."""
    extracted = spark.readStream.schema(schemas.BOOKING_EXTRACT).parquet(extract_source).select(
        "run_id", "booking_id", "provider_id", "source_system", F.col("extracted_at").alias("at"), F.lit(True).alias("is_extract")
    )
    loaded = spark.readStream.schema(schemas.BOOKING_LOADS).parquet(loads_source).select(
        "run_id", "booking_id", F.col("loaded_at").alias("at"), F.lit(False).alias("is_extract")
    )
    return extracted.unionByName(loaded, allowMissingColumns=True)


def undelivered_bookings(rows: DataFrame, limit: int) -> DataFrame:
    """The extracted rows without a load at most ``limit`` microseconds before or after them, one per run and booking."""
    first = F.min(F.struct("at", "provider_id", "source_system")).alias("first")
    extracted = rows.where("is_extract").groupBy(*_KEY).agg(first).select(*_KEY, "first.*").alias("e")
    loaded = rows.where("NOT is_extract").select(*_KEY, "at").alias("l")
    in_time = F.abs(F.col("l.at") - F.col("e.at")) <= limit
    same = [F.col(f"e.{name}") == F.col(f"l.{name}") for name in _KEY]
    return extracted.join(loaded, [*same, in_time], "left_anti").withColumn("is_extract", F.lit(True))


def start_undelivered_booking_stream(
    rows: DataFrame, path: str, checkpoint: str, limit_minutes: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream that adds alerts to the table at ``path``, each exactly once.

    ``rows`` comes from :func:`read_delivery_streams`.  An extracted row is alerted once ``limit_minutes`` have
    passed on the stream's clock without a load at most that long before or after it; later loads change nothing.
    """
    spark = rows.sparkSession
    limit = limit_minutes * 60_000_000
    awaited = f"{checkpoint}/awaited_bookings"

    def process(batch: DataFrame, epoch_id: int) -> None:
        known = read_epoch(spark, awaited, epoch_id - 1, f"{_ROW}, overdue BOOLEAN").where("NOT overdue").drop("overdue")
        arrived = batch.withColumn("at", F.unix_micros("at"))
        # The newest instant is kept as a row without a key.
        before = known.agg(F.max("at")).first()[0]
        newest = arrived.agg(F.max("at")).first()[0]
        clock = max((at for at in (before, newest) if at is not None), default=None)
        if before is not None:
            arrived = arrived.where(F.col("at") >= before)
        keyed = known.unionByName(arrived).where("run_id IS NOT NULL AND booking_id IS NOT NULL")
        passed = F.col("at") + limit
        waiting = undelivered_bookings(keyed, limit).withColumn("overdue", passed <= F.lit(clock))
        loads = keyed.where("NOT is_extract").where(passed >= F.lit(clock)).withColumn("overdue", F.lit(False))
        mark = spark.range(1).select(F.lit(clock).cast("long").alias("at"), F.lit(False).alias("overdue"))
        write_epoch(waiting.unionByName(loads).unionByName(mark, allowMissingColumns=True), awaited, epoch_id)
        overdue = read_epoch(spark, awaited, epoch_id, f"{_ROW}, overdue BOOLEAN").where("overdue")
        write_epoch(
            overdue.select(
                *_KEY, "provider_id", "source_system",
                F.timestamp_micros("at").alias("extracted_at"), F.timestamp_micros(passed).alias("alert_at"),
            ),
            path,
            epoch_id,
        )

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_undelivered_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts delivered so far."""
    return read_epochs(spark, path, ALERT_SCHEMA)
