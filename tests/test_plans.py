"""Physical-plan checks: no Python evaluation in the core jobs, pruned scans, broadcast of small sides."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from runwatch.operators.runs import run_log_ingest
from runwatch.plans import monitoring
from runwatch.plans.inputs import Inputs
from runwatch.sources import overwrite_table, read_stored_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (
        monitoring.sla_flags,
        monitoring.check_failure_rates,
        monitoring.top_incidents,
        monitoring.consecutive_failure_streaks,
        monitoring.sla_breaches_as_of_run,
        monitoring.run_concurrency_peak,
        monitoring.incident_episodes,
        monitoring.error_budget_burn,
    ):
        text = plan_text(job(spark, folder))
        assert "run_log.parquet" in text  # one plan from the raw input on: nothing ran while it was built
        assert "Python" not in text and "MapInPandas" not in text and "Scan ExistingRDD" not in text


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(monitoring.run_summary(spark, f"{data_root}/sf0.001"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("amount" not in line and "attempt" not in line for line in read_schema)


def test_catalog_join_is_broadcast_when_small(spark, data_root):
    text = plan_text(monitoring.owner_team_daily_health(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text


def test_status_filter_reaches_stored_scan(spark, data_root, scratch):
    runs = monitoring.run_log_ingest(spark, f"{data_root}/sf0.001")
    overwrite_table(runs, f"{scratch}/batch_runs", ["business_date"])
    stored = read_stored_table(spark, f"{scratch}/batch_runs", "batch_runs")
    text = plan_text(stored.where((F.col("status") == "FAILED") & (F.col("business_date") >= "2026-03-01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,FAILED)]" in text
    assert "PartitionFilters: [isnotnull(business_date" in text


def test_run_reports_are_sorted_only_after_their_shuffle(spark, data_root):
    reports = Inputs(spark, f"{data_root}/sf0.001").run_log
    tree = plan_text(run_log_ingest(reports)).split("\n\n")[0]
    assert "Exchange" in tree and "Sort" not in tree.rsplit("Exchange", 1)[1]
