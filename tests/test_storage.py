"""CSV round trips, whole-table overwrite and the incremental store."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.sources import overwrite_table, read_stored_table
from tests import builders as b


def _runs(spark):
    t = dt.datetime(2026, 1, 1, 1, 0, 0)
    # Made-up runs with awkward text: quotes, commas, line breaks, blanks, non-ASCII, empty vs NULL.
    rows = [
        ("r1", "j1", t.date(), t, t.replace(microsecond=250), " FAILED ", 1, 2, 3, "", None),
        ("r2", "j2", t.date(), t, None, "SUCCESS", 1, 2, 3, "E1", 'a, "b"\nc – é'),
        ("r3", "j3", dt.date(2026, 1, 2), t, t, "success", 0, 0, 0, None, "  padded  "),
    ]
    return spark.createDataFrame(rows, schemas.BATCH_RUNS)


def test_overwrite_replaces_whole_table(spark, scratch):
    df = _runs(spark)
    path = f"{scratch}/t"
    overwrite_table(df, path, ["business_date"])
    overwrite_table(df, path, ["business_date"])
    overwrite_table(df.where(F.col("business_date") == dt.date(2026, 1, 2)), path, ["business_date"])
    assert [r.run_id for r in read_stored_table(spark, path, "batch_runs").collect()] == ["r3"]


def test_rows_gathered_before_are_stored_without_another_shuffle(spark, scratch):
    df = spark.range(0, 40, 1, 2).selectExpr("id", "id % 2 AS part")
    overwrite_table(df, f"{scratch}/t", ["part"], gathered=True)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/t").collect()) == list(range(40))
    # Each of the two tasks wrote its own file; a shuffle would have joined them.
    assert len(glob.glob(f"{scratch}/t/part=0/*.parquet")) == 2
