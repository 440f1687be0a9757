"""Alerts on undelivered bookings over made-up rows that arrive in several deliveries."""

from __future__ import annotations

from runwatch import schemas
from runwatch.streaming import undelivered
from tests import builders as b


def _at(time):
    return b.ts(f"2024-01-02 {time}")


def _extract(booking, time, run="r1"):
    return (run, booking, 7, "direct-web", _at(time))


def _load(booking, time, run="r1"):
    return (run, booking, 7, "CONFIRMED", 1.0, "EUR", _at(time), _at(time))


def test_each_undelivered_booking_is_alerted_once_across_restarts(spark, scratch):
    deliveries = [
        (
            [_extract(n, "10:00:00") for n in (1, 2, 3, 4, 5)] + [_extract(6, "10:50:00")],
            [_load(1, "10:05:00"), _load(1, "10:06:00"), _load(2, "10:05:00", run="r2"), _load(None, "10:06:00"),
             _load(8, "10:01:00"), _load(9, "10:30:00")],
        ),
        # Booking 3 is loaded exactly at the limit, 4 a second later; 8 and 9 were loaded before their extraction.
        ([_extract(9, "11:30:00"), _extract(8, "11:30:00")], [_load(3, "11:00:00"), _load(4, "11:00:01"), _load(6, "11:10:00")]),
        # No load arrives any more.
        ([_extract(10, "12:00:00"), _extract(11, "12:30:00")], []),
        ([_extract(12, "13:00:00")], [_load(2, "12:45:00")]),
    ]
    seen = []
    for extract, loads in [*deliveries, ([], [])]:
        for name, rows, schema in (("extract", extract, schemas.BOOKING_EXTRACT), ("loads", loads, schemas.BOOKING_LOADS)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        rows = undelivered.read_delivery_streams(spark, f"{scratch}/loads", f"{scratch}/extract")
        undelivered.start_undelivered_booking_stream(rows, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
        seen.append(sorted(r.booking_id for r in undelivered.read_undelivered_alerts(spark, f"{scratch}/alerts").collect()))
    assert seen == [[], [2, 4, 5], [2, 4, 5, 8], [2, 4, 5, 8, 10], [2, 4, 5, 8, 10]]
    alerts = {r.booking_id: r for r in undelivered.read_undelivered_alerts(spark, f"{scratch}/alerts").collect()}
    assert alerts[5] == ("r1", 5, 7, "direct-web", _at("10:00:00"), _at("11:00:00"))


def test_rows_without_a_booking_move_the_clock(spark, scratch):
    spark.createDataFrame([_extract(1, "10:00:00")], schemas.BOOKING_EXTRACT).write.parquet(f"{scratch}/extract")
    spark.createDataFrame([_load(None, "11:00:00")], schemas.BOOKING_LOADS).write.parquet(f"{scratch}/loads")
    rows = undelivered.read_delivery_streams(spark, f"{scratch}/loads", f"{scratch}/extract")
    undelivered.start_undelivered_booking_stream(rows, f"{scratch}/alerts", f"{scratch}/checkpoint").awaitTermination()
    assert [r.booking_id for r in undelivered.read_undelivered_alerts(spark, f"{scratch}/alerts").collect()] == [1]
