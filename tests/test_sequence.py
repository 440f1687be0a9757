"""Order-based operators against brute-force computations on small made-up runs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.operators import learning, timeline


def _made_up_runs(spark, n=400, seed=7):
    # Made-up runs: one hot job holds most rows; ties in started_at are frequent.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        job = "hot" if rnd.random() < 0.6 else f"j{rnd.randint(0, 4)}"
        start = base + dt.timedelta(minutes=rnd.randint(0, 3000) // 7 * 7)
        status = rnd.choice(["FAILED", "FAILED", "SUCCESS", "SKIPPED", "Failed"])
        dur = rnd.randint(0, 4000)
        code = rnd.choice(["A", "B", None])
        rows.append((f"r{i:04d}", job, start.date(), start, start + dt.timedelta(seconds=dur), status, dur, 1, 1, code, None))
    return spark.createDataFrame(rows, schemas.BATCH_RUNS)


def _brute_streaks(pdf, flag):
    out = []
    for job, g in pdf.sort_values(["job_id", "started_at", "run_id"]).groupby("job_id"):
        cur = []
        for _, r in list(g.iterrows()) + [(None, None)]:
            if r is not None and flag(r):
                cur.append(r)
                continue
            if len(cur) >= 3:
                out.append((job, cur[0].run_id, len(cur), len({c.error_code for c in cur if c.error_code is not None})))
            cur = []
    return sorted(out)


def test_failure_streaks_match_brute_force(spark):
    df = _made_up_runs(spark)
    got = sorted((r.job_id, r.first_run_id, r.runs, r.distinct_codes) for r in timeline.consecutive_failure_streaks(df).collect())
    assert got == _brute_streaks(df.toPandas(), lambda r: r.status == "FAILED")
    assert got


def test_retry_recovery_matches_brute_force(spark):
    df = _made_up_runs(spark)
    pdf = df.toPandas()
    expected = {}
    for _, f in pdf[pdf.status == "FAILED"].iterrows():
        later = pdf[(pdf.job_id == f.job_id) & (pdf.business_date == f.business_date) & (pdf.status == "SUCCESS")
                    & (pdf.started_at > f.started_at)].sort_values(["started_at", "run_id"])
        expected[f.run_id] = None if later.empty else later.iloc[0].run_id
    got = {r.run_id: r.recovered_by for r in timeline.retry_recovery(df).collect()}
    assert got == expected


def test_as_of_sla_matches_brute_force(spark):
    t = dt.datetime
    feed = spark.createDataFrame(
        [
            ("hot", "n", "d", "o", 10, "c", "high", t(2024, 1, 1)),
            ("hot", "n", "d", "o", 60, "c", "high", t(2024, 1, 2, 12)),
            ("j1", "n", "d", "o", None, "c", "high", t(2024, 1, 1)),
            ("j2", "n", "d", "o", 5, "c", "high", t(2024, 1, 3)),
        ],
        schemas.JOB_CATALOG,
    )
    runs = _made_up_runs(spark)
    got = {r.run_id: r.sla_minutes_then for r in timeline.sla_breaches_as_of_run(runs, feed).collect()}
    expected = {}
    for r in runs.collect():
        versions = [(u, s) for j, _, _, _, s, _, _, u in feed.collect() if j == r.job_id and u <= r.started_at]
        if versions:
            sla = max(versions)[1]
            if sla is not None:
                expected[r.run_id] = sla
    assert got == expected


def test_concurrency_peak_matches_sweep(spark):
    t = dt.datetime
    rows = [
        ("a", "j", t(2024, 1, 1).date(), t(2024, 1, 1, 23, 0), t(2024, 1, 2, 1, 0), "SUCCESS", 7200, 1, 1, None, None),
        ("b", "j", t(2024, 1, 1).date(), t(2024, 1, 1, 23, 30), t(2024, 1, 3, 0, 0), "FAILED", 0, 1, 1, "TARGET_LOCK", None),
        ("c", "j", t(2024, 1, 2).date(), t(2024, 1, 2, 0, 30), t(2024, 1, 2, 0, 30), "SUCCESS", 0, 1, 1, None, None),
        ("d", "j", t(2024, 1, 2).date(), t(2024, 1, 2, 1, 0), t(2024, 1, 2, 2, 0), "SUCCESS", 0, 1, 1, None, None),
    ]
    runs = spark.createDataFrame(rows, schemas.BATCH_RUNS)
    got = {r.day.day: (r.peak_runs, r.peak_at, r.lock_failures) for r in timeline.run_concurrency_peak(runs).collect()}
    assert got == {
        1: (2, t(2024, 1, 1, 23, 30), 1),
        2: (2, t(2024, 1, 2, 0, 0), 0),
    }


def test_run_history_matches_brute_force_without_moving_runs_twice(spark):
    # The made-up runs are stretched over three weeks.
    start = 1_704_067_200
    stretched = F.timestamp_seconds(start + (F.unix_timestamp("started_at") - start) * 10)
    df = _made_up_runs(spark).withColumn("started_at", stretched)
    jobs = df.select("job_id").distinct().selectExpr(
        "job_id", "10L AS sla_minutes", "'high' AS criticality", "'d' AS domain", "'o' AS owner_team"
    )
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = learning.run_history_features(df, jobs)
        assert "hashpartitioning(coalesce(" not in history._jdf.queryExecution().executedPlan().toString()
        got = {r.run_id: (r.prior_runs, r.prior_failures, r.prev_failed) for r in history.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    expected, earlier = {}, {}
    for r in sorted(df.collect(), key=lambda r: (r.started_at, r.run_id)):
        before = earlier.setdefault(r.job_id, [])
        expected[r.run_id] = (len(before), sum(before), before[-1] if before else 0)
        before.append(r.status == "FAILED")
    assert got == expected
