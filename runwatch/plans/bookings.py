"""Jobs over the delivered booking rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.operators import bookings
from runwatch.plans.inputs import Inputs
from runwatch.sources import overwrite_table, work_folder

LOAD_LOG_SCHEMA = (
    "load_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, status STRING, "
    "rows_read BIGINT, rows_written BIGINT, rows_rejected BIGINT, error STRING"
)


class DuplicateBookings(RuntimeError):
    """Raised when the built table repeats a booking; the stored table stays as it was."""


def booking_fact_build(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replace ``bookings``, one current row per booking, and ``rejected_bookings``; returns the stored bookings.

    Every attempt adds one row to ``booking_load_log``, with its error if it failed.  By
    default the tables go to a new work folder.
    """
    out_dir = (out_dir or work_folder(spark, "booking_fact_build")).rstrip("/")
    started, counts, error = dt.datetime.now(dt.timezone.utc), (None, None, None), None
    try:
        counts = _build(spark, Inputs(spark, folder), out_dir)
    except Exception as failure:
        error = f"{type(failure).__name__}: {failure}"
        raise
    finally:
        finished = dt.datetime.now(dt.timezone.utc)
        entry = (str(uuid.uuid4()), started, finished, "FAILED" if error else "SUCCESS", *counts, error)
        spark.createDataFrame([entry], LOAD_LOG_SCHEMA).write.mode("append").parquet(f"{out_dir}/booking_load_log")
    return spark.read.parquet(f"{out_dir}/bookings").select(*bookings.BOOKING_COLUMNS)


def _build(spark: SparkSession, i: Inputs, out_dir: str) -> tuple[int, int, int]:
    """Build both tables in a work folder, check the key, then replace the stored ones; returns the three counts."""
    staging = work_folder(spark, "booking_fact_staging")
    bookings.checked_bookings(i.booking_loads, i.provider_registry).write.parquet(f"{staging}/checked")
    checked = spark.read.parquet(f"{staging}/checked")
    bookings.current_bookings(checked).write.parquet(f"{staging}/bookings")
    current = spark.read.parquet(f"{staging}/bookings")
    if not current.groupBy("booking_id").count().where("count > 1 OR booking_id IS NULL").isEmpty():
        raise DuplicateBookings("booking_id is null or repeated")
    rejected = checked.where(F.size("reasons") > 0)
    overwrite_table(rejected, f"{out_dir}/rejected_bookings")
    overwrite_table(current, f"{out_dir}/bookings")
    return checked.count(), current.count(), rejected.count()


def bookings_to_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose newest extracted version never reached the target, as the work list of a reload."""
    i = Inputs(spark, folder)
    return bookings.bookings_to_reload(i.booking_extract, i.booking_loads)
