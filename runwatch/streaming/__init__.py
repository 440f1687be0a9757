"""Structured Streaming jobs over the run-report and booking-row streams.

Each job reads a stream (any file or message source with the raw schema),
processes every micro-batch with ``foreachBatch`` into stored tables keyed
and partitioned for small, idempotent updates, and saves its progress in a
checkpoint location, so a restart resumes from the last committed micro-batch
without losing or doubling anything.
"""
