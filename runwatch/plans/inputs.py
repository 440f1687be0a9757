"""Lazy access to the raw inputs of a folder and to the conformed tables built from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators.catalog import job_catalog_load
from runwatch.operators.incidents import incident_patterns
from runwatch.operators.health import daily_job_health
from runwatch.operators.quality import quality_ledger
from runwatch.operators.runs import run_log_ingest
from runwatch.sources import read_input


class Inputs:
    """The raw inputs under ``folder`` and the monitoring tables derived from them (all lazy DataFrames).

    All instants in the inputs are UTC, and calendar days, hourly windows and
    exported offsets are defined in UTC, so the session time zone is set to
    UTC here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def run_log(self) -> DataFrame:
        return self.raw("run_log")

    @cached_property
    def job_catalog(self) -> DataFrame:
        return self.raw("job_catalog")

    @cached_property
    def job_dependencies(self) -> DataFrame:
        return self.raw("job_dependencies")

    @cached_property
    def booking_extract(self) -> DataFrame:
        return self.raw("booking_extract")

    @cached_property
    def booking_loads(self) -> DataFrame:
        return self.raw("booking_loads")

    @cached_property
    def provider_registry(self) -> DataFrame:
        return self.raw("provider_registry")

    @cached_property
    def check_rules(self) -> DataFrame:
        return self.raw("check_rules")

    @cached_property
    def error_playbook(self) -> DataFrame:
        return self.raw("error_playbook")

    @cached_property
    def runs(self) -> DataFrame:
        """``batch_runs``: the conformed run log (orphan runs included)."""
        return run_log_ingest(self.run_log)

    @cached_property
    def lean_runs(self) -> DataFrame:
        """``batch_runs`` without ``error_message``: same rows, for jobs that never read messages."""
        return run_log_ingest(self.run_log, with_messages=False)

    @cached_property
    def jobs(self) -> DataFrame:
        """``batch_jobs``: the current catalog."""
        return job_catalog_load(self.job_catalog)

    @cached_property
    def checks(self) -> DataFrame:
        """``data_quality_checks`` over all conformed runs."""
        return quality_ledger(
            self.lean_runs, self.booking_extract, self.booking_loads, self.provider_registry, self.check_rules
        )

    @cached_property
    def patterns(self) -> DataFrame:
        """``incident_patterns`` over all conformed runs."""
        return incident_patterns(self.lean_runs, self.error_playbook)

    @cached_property
    def mart(self) -> DataFrame:
        """``mart_daily_job_health`` over the conformed runs of catalogued jobs."""
        return daily_job_health(self.lean_runs, self.jobs)
