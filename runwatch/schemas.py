"""Declared schemas of the raw inputs, the side inputs and the five monitoring tables.

Every reader in the library applies one of these schemas instead of inferring
one, so a type change upstream fails the read rather than silently changing a
column.  Column order is the published order of each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- raw inputs -------------------------------------------------------------

JOB_CATALOG = _struct(
    ("job_id", _S),
    ("job_name", _S),
    ("domain", _S),
    ("owner_team", _S),
    ("sla_minutes", _L),
    ("schedule_cron", _S),
    ("criticality", _S),
    ("updated_at", _TS),
)

JOB_DEPENDENCIES = _struct(("upstream_job_id", _S), ("downstream_job_id", _S), ("expected_lag_minutes", _L))

RUN_LOG = _struct(
    ("run_id", _S),
    ("job_id", _S),
    ("business_date", _D),
    ("started_at", _TS),
    ("completed_at", _TS),
    ("status", _S),
    ("failed", T.BooleanType()),
    ("attempt", T.IntegerType()),
    ("duration_seconds", _L),
    ("rows_read", _L),
    ("rows_written", _L),
    ("error_code", _S),
    ("error_message", _S),
    ("logged_at", _TS),
)

BOOKING_EXTRACT = _struct(
    ("run_id", _S),
    ("booking_id", _L),
    ("provider_id", _L),
    ("source_system", _S),
    ("extracted_at", _TS),
)

BOOKING_LOADS = _struct(
    ("run_id", _S),
    ("booking_id", _L),
    ("provider_id", _L),
    ("booking_status", _S),
    ("amount", T.DoubleType()),
    ("currency", _S),
    ("booked_at", _TS),
    ("loaded_at", _TS),
)

PROVIDER_REGISTRY = _struct(
    ("provider_id", _L),
    ("provider_name", _S),
    ("country_code", _S),
    ("is_active", T.BooleanType()),
    ("registered_at", _TS),
)

CHECK_RULES = _struct(("check_name", _S), ("threshold_failed_records", _L))

ERROR_PLAYBOOK = _struct(("error_code", _S), ("recommendation", _S))

RAW_INPUTS: dict[str, T.StructType] = {
    "job_catalog": JOB_CATALOG,
    "job_dependencies": JOB_DEPENDENCIES,
    "run_log": RUN_LOG,
    "booking_extract": BOOKING_EXTRACT,
    "booking_loads": BOOKING_LOADS,
    "provider_registry": PROVIDER_REGISTRY,
    "check_rules": CHECK_RULES,
    "error_playbook": ERROR_PLAYBOOK,
}

# ---- the five monitoring tables --------------------------------------------

BATCH_JOBS = _struct(
    ("job_id", _S),
    ("job_name", _S),
    ("domain", _S),
    ("owner_team", _S),
    ("sla_minutes", _L),
    ("schedule_cron", _S),
    ("criticality", _S),
)

BATCH_RUNS = _struct(
    ("run_id", _S),
    ("job_id", _S),
    ("business_date", _D),
    ("started_at", _TS),
    ("completed_at", _TS),
    ("status", _S),
    ("duration_seconds", _L),
    ("rows_read", _L),
    ("rows_written", _L),
    ("error_code", _S),
    ("error_message", _S),
)

DATA_QUALITY_CHECKS = _struct(
    ("check_id", _S),
    ("run_id", _S),
    ("check_name", _S),
    ("status", _S),
    ("failed_records", _L),
    ("threshold_failed_records", _L),
    ("checked_at", _TS),
)

INCIDENT_PATTERNS = _struct(
    ("error_code", _S),
    ("occurrences", _L),
    ("affected_jobs", _L),
    ("first_seen", _TS),
    ("last_seen", _TS),
    ("recommendation", _S),
)

MART_DAILY_JOB_HEALTH = _struct(
    ("business_date", _D),
    ("total_runs", _L),
    ("successful_runs", _L),
    ("failed_runs", _L),
    ("sla_breaches", _L),
    ("success_rate", T.DoubleType()),
    ("avg_duration_seconds", T.DoubleType()),
    ("total_rows_written", _L),
)

MONITORING_TABLES: dict[str, T.StructType] = {
    "batch_jobs": BATCH_JOBS,
    "batch_runs": BATCH_RUNS,
    "data_quality_checks": DATA_QUALITY_CHECKS,
    "incident_patterns": INCIDENT_PATTERNS,
    "mart_daily_job_health": MART_DAILY_JOB_HEALTH,
}

# Columns allowed to be NULL in each monitoring table; every other column is NOT NULL.
NULLABLE_COLUMNS: dict[str, frozenset[str]] = {
    "batch_jobs": frozenset(),
    "batch_runs": frozenset({"error_code", "error_message"}),
    "data_quality_checks": frozenset(),
    "incident_patterns": frozenset(),
    "mart_daily_job_health": frozenset(),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("batch_runs", "job_id", "batch_jobs", "job_id"),
    ("data_quality_checks", "run_id", "batch_runs", "run_id"),
)


def ddl(schema: T.StructType) -> str:
    """The schema as a Spark DDL string, e.g. for ``spark.read.schema``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
