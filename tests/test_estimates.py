"""Queries without an exact answer: approximations within bounds, learned analytics by hold-out metrics."""

from __future__ import annotations

from pyspark.sql import functions as F

from runwatch.operators import incidents, learning, statistics
from runwatch.plans.inputs import Inputs


def test_approximate_patterns_stay_within_bounds(spark, data_root):
    i = Inputs(spark, f"{data_root}/odd")
    exact = {r.error_code: r for r in i.patterns.collect()}
    approx = {r.error_code: r for r in incidents.approx_incident_patterns(i.lean_runs, i.error_playbook).collect()}
    assert set(exact) == set(approx)
    for code, e in exact.items():
        a = approx[code]
        assert (a.occurrences, a.first_seen, a.last_seen, a.recommendation) == (
            e.occurrences, e.first_seen, e.last_seen, e.recommendation
        )
        assert 1 <= a.affected_jobs <= a.occurrences
        assert abs(a.affected_jobs - e.affected_jobs) <= 0.05 * e.affected_jobs


def test_approximate_daily_activity_within_five_percent(spark, data_root):
    runs = Inputs(spark, f"{data_root}/sf0.01").lean_runs
    exact = {
        r.business_date: r
        for r in runs.groupBy("business_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("job_id").alias("active"),
            F.count_distinct(F.when(F.col("status") == "FAILED", F.col("job_id"))).alias("failing"),
        )
        .collect()
    }
    for r in statistics.approx_daily_active_jobs(runs).collect():
        e = exact[r.business_date]
        assert r.runs == e.runs
        assert abs(r.active_jobs - e.active) <= 0.05 * e.active
        assert abs(r.failing_jobs - e.failing) <= max(0.05 * e.failing, 0)


def test_error_code_classifier_hold_out_accuracy(spark, data_root):
    runs = Inputs(spark, f"{data_root}/sf0.01").runs
    result = learning.error_code_classifier(runs)
    assert result.holdout_accuracy >= 0.9
    uncoded = runs.where((F.col("status") == "FAILED") & F.col("error_message").isNotNull() & F.col("error_code").isNull())
    predictions = result.predictions.collect()
    assert {p.run_id for p in predictions} == {r.run_id for r in uncoded.select("run_id").collect()}
    assert all(p.predicted_code in result.labels and 0.0 <= p.confidence <= 1.0 for p in predictions)


def test_message_clusters_cover_every_failure_once(spark, data_root):
    runs = Inputs(spark, f"{data_root}/sf0.01").runs
    clusters = learning.error_message_clusters(runs)
    failed = runs.where((F.col("status") == "FAILED") & F.col("error_message").isNotNull()).count()
    assert clusters.agg(F.sum("failed_runs")).first()[0] == failed
    assert clusters.select("signature").distinct().count() == clusters.count()
    # Messages that differ only in numbers share one signature.
    one = spark.createDataFrame([("worker 12 stopped: memory limit of 488 MB exceeded",), ("worker 7 stopped: memory limit of 9 MB exceeded",)], "m STRING")
    assert one.select(learning.message_signature("m")).distinct().count() == 1


def test_failure_risk_scores_every_job_with_runs(spark, data_root):
    i = Inputs(spark, f"{data_root}/sf0.01")
    result = learning.run_failure_risk_model(i.lean_runs, i.jobs)
    scores = result.scores.collect()
    with_runs = i.lean_runs.join(i.jobs.select("job_id"), "job_id", "left_semi").select("job_id").distinct().count()
    assert len(scores) == with_runs
    assert all(0.0 <= s.failure_probability <= 1.0 for s in scores)
    assert 0.0 <= result.holdout_auc <= 1.0
