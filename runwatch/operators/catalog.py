"""Job catalog: current definitions, rejected jobs and the full revision history.

The catalog feed delivers revisions of job definitions, sometimes twice and
with inconsistently written labels.  ``job_catalog_load`` keeps the newest
revision of each job (the ``batch_jobs`` table); a job whose newest revision
lacks a required value is rejected rather than replaced by an older revision.
``job_catalog_history`` keeps every version with its validity period so runs
can be judged by the definition in force when they started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions import clean_label
from runwatch.operators.sequence import with_running

JOB_COLUMNS = schemas.BATCH_JOBS.fieldNames()
_ATTRIBUTES = [c for c in JOB_COLUMNS if c != "job_id"]


def cleaned_catalog(job_catalog: DataFrame, *others: str) -> DataFrame:
    """The feed with ``domain`` and ``criticality`` trimmed and lower-cased."""
    return job_catalog.select(
        "job_id",
        "job_name",
        clean_label("domain").alias("domain"),
        "owner_team",
        "sla_minutes",
        "schedule_cron",
        clean_label("criticality").alias("criticality"),
        "updated_at",
        *others,
    )


def current_revisions(job_catalog: DataFrame, prefer: tuple[str, ...] = (), per: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``job_id``, and per value of the columns ``per``: its revision with the greatest ``updated_at``.

    ``max`` over a struct led by ``updated_at`` picks the newest revision with
    a partial aggregation before the shuffle, so a job with very many
    revisions never lands whole in one task.  Ties at the newest instant are
    broken by the greatest value of the columns ``prefer``, then by the remaining
    columns; exact repeats collapse.
    """
    newest = F.max(F.struct("updated_at", *prefer, *_ATTRIBUTES)).alias("rev")
    cleaned = cleaned_catalog(job_catalog, *prefer, *per)
    return cleaned.groupBy("job_id", *per).agg(newest).select("job_id", *per, "rev.*").drop(*prefer)


def missing_required() -> F.Column:
    return F.greatest(*[F.col(c).isNull() for c in JOB_COLUMNS])


def job_catalog_load(job_catalog: DataFrame) -> DataFrame:
    """The ``batch_jobs`` table: the complete current definition of every job."""
    return current_revisions(job_catalog).where(~missing_required()).select(*JOB_COLUMNS)


def job_catalog_rejects(job_catalog: DataFrame) -> DataFrame:
    """Jobs left out of ``batch_jobs`` because their newest revision lacks a required value."""
    current = current_revisions(job_catalog)
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in JOB_COLUMNS])
    return current.where(missing_required()).select(
        *JOB_COLUMNS,
        "updated_at",
        F.lit("missing_value").alias("reason"),
        missing.alias("missing_columns"),
    )


HISTORY_COLUMNS = [
    "job_id",
    "valid_from",
    "valid_to",
    "is_current",
    "sla_minutes",
    "criticality",
    "job_name",
    "owner_team",
    "domain",
]


def catalog_versions(job_catalog: DataFrame) -> DataFrame:
    """One row per (job, ``updated_at``): revisions published at the same instant are one version."""
    rest = ["sla_minutes", "criticality", "job_name", "owner_team", "domain"]
    return (
        cleaned_catalog(job_catalog)
        .groupBy("job_id", "updated_at")
        .agg(F.max(F.struct(*rest)).alias("v"))
        .select("job_id", "updated_at", "v.*")
    )


def job_catalog_history(job_catalog: DataFrame) -> DataFrame:
    """Every version of every job with its validity period ``[valid_from, valid_to)``.

    The next version is the latest one before it in falling order of ``updated_at``,
    looked up within 30 days and then between them.
    """
    age = -F.coalesce(F.unix_micros("updated_at"), F.lit(0))
    joined = with_running(
        catalog_versions(job_catalog).withColumn("age", age),
        ["job_id"],
        F.floor(F.col("age") / (30 * 86_400_000_000)),
        ["age"],
        latest={"next_from": F.col("updated_at")},
    )
    return joined.select(
        "job_id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_from").alias("valid_to"),
        F.col("next_from").isNull().alias("is_current"),
        "sla_minutes",
        "criticality",
        "job_name",
        "owner_team",
        "domain",
    )


def merge_catalog_history(history: DataFrame, new_revisions: DataFrame) -> DataFrame:
    """Merge newly arrived catalog revisions into a stored history, closing previous versions.

    The stored versions and the new revisions are re-versioned together, so a
    revision arriving out of order lands between the right neighbours and a
    revision already in the history changes nothing.
    """
    stored = history.select(
        "job_id",
        "job_name",
        "domain",
        "owner_team",
        "sla_minutes",
        F.lit(None).cast("string").alias("schedule_cron"),
        "criticality",
        F.col("valid_from").alias("updated_at"),
    )
    incoming = cleaned_catalog(new_revisions).select(*stored.columns)
    return job_catalog_history(stored.unionByName(incoming))
