"""Laws that must hold on real inputs: totals agree, ledger size, pattern reach, partitioning independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from runwatch.plans.inputs import Inputs
from runwatch.operators import health, incidents, quality


def test_laws_on_sf001(spark, data_root):
    i = Inputs(spark, f"{data_root}/sf0.01")
    mart = i.mart.agg(*[F.sum(c).alias(c) for c in ("total_runs", "successful_runs", "failed_runs", "sla_breaches")]).first()
    flags = health.sla_flags(i.lean_runs, i.jobs)
    matched = health.run_summary(flags.withColumn("rows_written", F.lit(0))).first()
    assert (mart.total_runs, mart.successful_runs, mart.failed_runs) == tuple(matched)[:3]
    assert mart.sla_breaches == health.sla_breach_count(i.lean_runs, i.jobs).first()[0]
    assert i.mart.where(F.col("successful_runs") + F.col("failed_runs") > F.col("total_runs")).count() == 0

    runs = i.lean_runs
    failed = runs.where(F.col("status") == "FAILED").count()
    ledger_rows = i.checks.count()
    assert ledger_rows == failed + 5 * (runs.count() - failed)
    assert health.quality_failure_count(i.checks).first()[0] >= failed

    p = i.patterns
    assert p.where((F.col("affected_jobs") < 1) | (F.col("affected_jobs") > F.col("occurrences"))).count() == 0
    assert p.where(F.col("first_seen") > F.col("last_seen")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    i = Inputs(spark, f"{data_root}/sf0.001")
    shuffled = i.lean_runs.repartition(7, F.rand(seed=1))
    assert sorted(health.daily_job_health(shuffled, i.jobs).collect()) == sorted(i.mart.collect())
    assert sorted(incidents.incident_patterns(shuffled.coalesce(1), i.error_playbook).collect()) == sorted(
        i.patterns.collect()
    )
    ledger = quality.quality_ledger(
        shuffled, i.booking_extract.repartition(5), i.booking_loads.repartition(3), i.provider_registry, i.check_rules
    )
    assert sorted(ledger.collect()) == sorted(i.checks.collect())
