"""The booking table: cleaning, rejected rows, the newest version, the load log, and reloads."""

from __future__ import annotations

import pytest

from runwatch import schemas
from runwatch.operators import bookings
from runwatch.plans import bookings as jobs
from tests import builders as b

T0, T1, T2 = (b.ts(f"2024-01-0{n} 00:00:00") for n in (1, 2, 3))


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, schemas.BOOKING_LOADS).write.mode("overwrite").parquet(f"{folder}/booking_loads.parquet")
    providers = [(7, "made-up inn", "DE", True, T0)]
    spark.createDataFrame(providers, schemas.PROVIDER_REGISTRY).write.mode("overwrite").parquet(
        f"{folder}/provider_registry.parquet"
    )


def test_bookings_are_cleaned_and_rejected_rows_displace_nothing(spark, scratch):
    rows = [
        ("r1", 1, 7, " confirmed\r\n", -5.0, "eur\t", T0, T0),
        ("r2", 1, 7, "CNF", 9.0, "EUR", T0, T1),
        ("r1", 2, None, "PENDING", None, None, T0, T0),
        ("r2", 2, None, "Completed", None, None, T0, T0),
        ("r2", 2, None, "Completed", None, None, T0, T0),
        ("r3", None, 8, None, 1.0, "EUR", T0, T2),
    ]
    _tables(spark, scratch, rows)
    for _ in range(2):
        got = jobs.booking_fact_build(spark, scratch, f"{scratch}/out")
        assert sorted(tuple(r) for r in got.collect()) == [
            (1, "r1", 7, "CONFIRMED", -5.0, "EUR", T0, T0),
            (2, "r2", None, "COMPLETED", None, None, T0, T0),
        ]
    rejected = spark.read.parquet(f"{scratch}/out/rejected_bookings").collect()
    assert {(r.run_id, *r.reasons) for r in rejected} == {
        ("r2", "status_not_accepted"), ("r3", "null_key", "status_not_accepted", "unknown_provider"),
    }
    log = spark.read.parquet(f"{scratch}/out/booking_load_log").collect()
    assert [(r.status, r.rows_read, r.rows_written, r.rows_rejected, r.error) for r in log] == [("SUCCESS", 6, 2, 2, None)] * 2


def test_a_failed_load_is_logged_and_keeps_the_stored_table(spark, scratch, monkeypatch):
    _tables(spark, scratch, [("r1", 1, 7, "PENDING", 1.0, "EUR", T0, T0)])
    jobs.booking_fact_build(spark, scratch, f"{scratch}/out")
    newest = bookings.current_bookings
    monkeypatch.setattr(bookings, "current_bookings", lambda checked: newest(checked).union(newest(checked)))
    with pytest.raises(jobs.DuplicateBookings):
        jobs.booking_fact_build(spark, scratch, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/bookings").count() == 1
    log = spark.read.parquet(f"{scratch}/out/booking_load_log").orderBy("started_at").collect()
    assert [(r.status, r.rows_written) for r in log] == [("SUCCESS", 1), ("FAILED", None)]
    assert "repeated" in log[1].error


def test_lost_versions_are_open_until_a_later_version_is_loaded(spark):
    extract = spark.createDataFrame(
        [("r1", 1, 7, "s", T0), ("r2", 1, 7, "s", T1), ("r1", 2, 7, "s", T0), ("r2", 2, 7, "s", T1), ("r3", 2, 7, "s", T2),
         ("r1", 3, 7, "s", T0), ("r2", 3, 8, "u", T0)],
        schemas.BOOKING_EXTRACT,
    )
    # Booking 1 was healed by r2; booking 2 lost its two newest versions; booking 3 was never loaded.
    loaded = [("r2", 1), ("r2", 1), ("r1", 2), ("r9", 3), (None, 3), ("r1", None)]
    loads = spark.createDataFrame([(r, k, None, None, None, None, T0, T0) for r, k in loaded], schemas.BOOKING_LOADS)
    open_bookings = bookings.bookings_to_reload(extract, loads)
    assert sorted(tuple(r) for r in open_bookings.collect()) == [
        (2, "r3", 7, "s", 2, T1, T0), (3, "r2", 8, "u", 2, T0, None),
    ]
