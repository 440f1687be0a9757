"""Booking rows as delivered by loader jobs: the current booking table, and bookings that never arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions import ACCEPTED_BOOKING_STATUSES
from runwatch.operators.quality import flag_unknown_keys, not_accepted

BOOKING_COLUMNS = [
    "booking_id", "run_id", "provider_id", "booking_status", "amount", "currency", "booked_at", "loaded_at"
]
#: Of a booking's rows, the greatest in these columns is the current one.
_RECENCY = ["loaded_at", "run_id", "booked_at", "amount", "booking_status", "provider_id", "currency"]


def clean_code(name: str) -> Column:
    """A code without surrounding spaces, tabs and line breaks, its letters a-z in upper case."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.btrim(F.col(name), F.lit(" \t\r\n")), letters, letters.upper())


def checked_bookings(
    loads: DataFrame, registry: DataFrame, accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES
) -> DataFrame:
    """Delivered rows with cleaned codes and ``reasons``: why a row is rejected, empty for accepted rows."""
    cleaned = loads.withColumns({name: clean_code(name) for name in ("booking_status", "currency")})
    reasons = F.array(
        F.when(F.col("booking_id").isNull(), F.lit("null_key")),
        F.when(not_accepted("booking_status", accepted), F.lit("status_not_accepted")),
        F.when(F.col("_unknown"), F.lit("unknown_provider")),
    )
    flagged = flag_unknown_keys(cleaned, registry, "provider_id")
    return flagged.select(*BOOKING_COLUMNS, F.array_compact(reasons).alias("reasons"))


def current_bookings(checked: DataFrame) -> DataFrame:
    """The newest accepted row of every booking.  A rejected row never displaces an older accepted one."""
    newest = F.max(F.struct(*_RECENCY)).alias("newest")
    accepted = checked.where(F.size("reasons") == 0).groupBy("booking_id").agg(newest)
    return accepted.select("booking_id", "newest.*").select(*BOOKING_COLUMNS)


def bookings_to_reload(extract: DataFrame, loads: DataFrame) -> DataFrame:
    """Bookings whose newest extracted version never reached the target.

    An extracted row is loaded when the same run loaded the same booking.  A lost row
    is open until a version of its booking that is as new or newer is loaded.
    """
    arrived = loads.select("run_id", "booking_id").distinct().withColumn("arrived", F.lit(True))
    versions = extract.join(arrived, ["run_id", "booking_id"], "left")
    loaded = versions.where("arrived").groupBy("booking_id").agg(F.max("extracted_at").alias("last_loaded_version"))
    lost = versions.where(F.col("arrived").isNull()).join(loaded, "booking_id", "left")
    still_open = F.coalesce(F.col("extracted_at") > F.col("last_loaded_version"), F.lit(True))
    newest = F.max(F.struct("extracted_at", "run_id", "provider_id", "source_system")).alias("newest")
    bookings = lost.where(still_open).groupBy("booking_id").agg(
        newest,
        F.count(F.lit(1)).alias("lost_versions"),
        F.min("extracted_at").alias("lost_since"),
        F.max("last_loaded_version").alias("last_loaded_version"),
    )
    return bookings.select(
        "booking_id", "newest.run_id", "newest.provider_id", "newest.source_system",
        "lost_versions", "lost_since", "last_loaded_version",
    )
