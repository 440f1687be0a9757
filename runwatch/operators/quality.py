"""Data-quality checks on loaded rows, their verdicts and the quality ledger.

Five checks measure each loader run's target rows: missing keys, repeated
keys, statuses outside the accepted set, the row-count gap between source and
target, and rows pointing at an unregistered provider.  Each check is a
generic operator over any table (key, column and grouping are parameters) and
returns ``(*by, check_name, failed_records)``, zero counts included.

``run_measurements`` computes all five for every run in one plan: the target
table is reduced to one row per (run, provider) -- which also collapses a hot
provider's rows per run -- and to one row per (run, key); every per-run
result ends hash-partitioned on ``run_id``, so the joins that combine them do
not shuffle again.  The ledger then judges each measurement against its rule
and adds one failing completion-gate row per failed run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.functions import (
    ACCEPTED_BOOKING_STATUSES,
    CHECK_ACCEPTED_VALUES,
    CHECK_FAIL,
    CHECK_FOREIGN_KEY,
    CHECK_KEY_NOT_NULL,
    CHECK_KEY_UNIQUE,
    CHECK_NAMES,
    CHECK_PASS,
    CHECK_ROW_COUNT,
    GATE_CHECK,
    RUN_FAILED,
    count_where,
    ratio_half_up,
)

CHECK_COLUMNS = schemas.DATA_QUALITY_CHECKS.fieldNames()


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _result(df: DataFrame, by: list[str], check_name: str) -> DataFrame:
    return df.select(*by, F.lit(check_name).alias("check_name"), F.col("failed_records").cast("long"))


def _any_null(keys: list[str]) -> Column:
    return F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()


def check_key_not_null(df: DataFrame, keys: str | Sequence[str] = "booking_id", by: str | Sequence[str] = "run_id") -> DataFrame:
    """Rows in which any key column is NULL, per group."""
    keys, by = _as_list(keys), _as_list(by)
    counted = df.groupBy(*by).agg(count_where(_any_null(keys)).alias("failed_records"))
    return _result(counted, by, CHECK_KEY_NOT_NULL)


def check_key_unique(df: DataFrame, keys: str | Sequence[str] = "booking_id", by: str | Sequence[str] = "run_id") -> DataFrame:
    """Surplus rows per group: a non-NULL key seen n times adds n - 1 (NULL keys are left to the not-null check)."""
    keys, by = _as_list(keys), _as_list(by)
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("n"))
    surplus = F.sum(F.when(~_any_null(keys), F.col("n") - 1).otherwise(0))
    counted = per_key.groupBy(*by).agg(surplus.alias("failed_records"))
    return _result(counted, by, CHECK_KEY_UNIQUE)


def not_accepted(column: str, values: Sequence[str]) -> Column:
    """True when ``column`` is NULL or not exactly one of ``values``."""
    return ~F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def check_accepted_values(
    df: DataFrame,
    column: str = "booking_status",
    values: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
    by: str | Sequence[str] = "run_id",
) -> DataFrame:
    """Rows whose value is NULL or outside the accepted set, per group (exact comparison)."""
    by = _as_list(by)
    counted = df.groupBy(*by).agg(count_where(not_accepted(column, values)).alias("failed_records"))
    return _result(counted, by, CHECK_ACCEPTED_VALUES)


def _group_counts(df: DataFrame, by: list[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def check_row_count(source: DataFrame, target: DataFrame, by: str | Sequence[str] = "run_id") -> DataFrame:
    """Absolute difference of row counts per group; a group missing on one side counts 0 there."""
    by = _as_list(by)
    joined = _group_counts(source, by, "source_rows").join(_group_counts(target, by, "target_rows"), by, "full")
    gap = F.abs(F.coalesce(F.col("source_rows"), F.lit(0)) - F.coalesce(F.col("target_rows"), F.lit(0)))
    return _result(joined.withColumn("failed_records", gap), by, CHECK_ROW_COUNT)


def unknown_keys(child: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Distinct non-NULL child key values absent from the parent.

    Both sides are reduced to distinct keys before the anti join, so the result
    (usually tiny) can be broadcast back to the child rows and a hot key never
    meets a shuffle join.
    """
    parent_keys = parent.select(F.col(parent_on or on).alias(on)).distinct()
    child_keys = child.select(on).where(F.col(on).isNotNull()).distinct()
    return child_keys.join(parent_keys, on, "left_anti")


def flag_unknown_keys(child: DataFrame, parent: DataFrame, on: str, tasks_per_key: int = 16) -> DataFrame:
    """Add ``_unknown``: true for rows whose key has no parent row, else NULL.

    The rows of one key, and those without a key, are spread over ``tasks_per_key`` tasks.
    """
    share = F.pmod(F.xxhash64(*child.columns), F.lit(tasks_per_key)).cast("int")
    missing = unknown_keys(child, parent, on).select(
        on, F.explode(F.sequence(F.lit(0), F.lit(tasks_per_key - 1))).alias("_share"), F.lit(True).alias("_unknown")
    )
    return child.withColumn("_share", share).join(missing, [on, "_share"], "left").drop("_share")


def check_foreign_key(
    child: DataFrame,
    parent: DataFrame,
    on: str = "provider_id",
    parent_on: str | None = None,
    by: str | Sequence[str] = "run_id",
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, per group (NULL keys are no violation)."""
    by = _as_list(by)
    pairs = child.groupBy(*by, on).agg(F.count(F.lit(1)).alias("n"))
    missing = unknown_keys(child, parent, on, parent_on).withColumn("_unknown", F.lit(True))
    flagged = pairs.join(missing, on, "left")
    counted = flagged.groupBy(*by).agg(
        F.sum(F.when(F.col("_unknown"), F.col("n")).otherwise(0)).alias("failed_records")
    )
    return _result(counted, by, CHECK_FOREIGN_KEY)


def _load_measures(
    extract: DataFrame,
    loads: DataFrame,
    registry: DataFrame,
    accepted: Sequence[str],
) -> DataFrame:
    """All five measures per run id found in the extract or the loads (wide, one row per run)."""
    missing = unknown_keys(loads, registry, "provider_id").withColumn("_unknown", F.lit(True))
    per_provider = loads.groupBy("run_id", "provider_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("booking_id").isNull()).alias("null_keys"),
        count_where(not_accepted("booking_status", accepted)).alias("bad_status"),
    )
    per_run = (
        per_provider.join(missing, "provider_id", "left")
        .groupBy("run_id")
        .agg(
            F.sum("n").alias("loaded_rows"),
            F.sum("null_keys").alias(CHECK_KEY_NOT_NULL),
            F.sum("bad_status").alias(CHECK_ACCEPTED_VALUES),
            F.sum(F.when(F.col("_unknown"), F.col("n")).otherwise(0)).alias(CHECK_FOREIGN_KEY),
        )
    )
    surplus = (
        loads.where(F.col("booking_id").isNotNull())
        .groupBy("run_id", "booking_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("run_id")
        .agg(F.sum(F.col("n") - 1).alias(CHECK_KEY_UNIQUE))
    )
    extracted = _group_counts(extract, ["run_id"], "extract_rows")
    loaded = per_run.join(surplus, "run_id", "left")
    both = loaded.join(extracted, "run_id", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "run_id",
        F.coalesce(F.col(CHECK_KEY_NOT_NULL).cast("long"), zero).alias(CHECK_KEY_NOT_NULL),
        F.coalesce(F.col(CHECK_KEY_UNIQUE).cast("long"), zero).alias(CHECK_KEY_UNIQUE),
        F.coalesce(F.col(CHECK_ACCEPTED_VALUES).cast("long"), zero).alias(CHECK_ACCEPTED_VALUES),
        F.abs(F.coalesce(F.col("extract_rows"), zero) - F.coalesce(F.col("loaded_rows").cast("long"), zero)).alias(
            CHECK_ROW_COUNT
        ),
        F.coalesce(F.col(CHECK_FOREIGN_KEY).cast("long"), zero).alias(CHECK_FOREIGN_KEY),
    )


def run_measurements(
    runs: DataFrame,
    extract: DataFrame,
    loads: DataFrame,
    registry: DataFrame,
    rules: DataFrame,
    accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
) -> DataFrame:
    """Every non-failed run measured on each rule's check: ``run_id, check_name, failed_records``.

    A run with no booking rows measures 0; booking rows of unknown runs are
    ignored.  Carries the run's ``completed_at`` for the ledger.  A rule
    naming a check that this library does not measure fails the job.
    """
    measured = runs.where(F.coalesce(F.col("status") != RUN_FAILED, F.lit(True))).select(
        "run_id", "completed_at"
    )
    wide = measured.join(_load_measures(extract, loads, registry, accepted), "run_id", "left")
    zero = F.lit(0).cast("long")
    wide = wide.select("run_id", "completed_at", *[F.coalesce(F.col(c), zero).alias(c) for c in CHECK_NAMES])
    long = wide.unpivot(["run_id", "completed_at"], list(CHECK_NAMES), "check_name", "failed_records")
    unknown = F.raise_error(F.concat(F.lit("no such load check: "), F.col("check_name"))).cast("string")
    known = F.when(F.col("check_name").isin(*CHECK_NAMES), F.col("check_name")).otherwise(unknown)
    return long.join(rules.select(known.alias("check_name")).distinct(), "check_name").select(
        "run_id", "check_name", "failed_records", "completed_at"
    )


def check_verdict(measurements: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge each measurement: ``PASS`` when failed_records <= the rule's threshold (0 without a rule)."""
    thresholds = rules.select("check_name", "threshold_failed_records")
    judged = measurements.join(thresholds, "check_name", "left").withColumn(
        "threshold_failed_records", F.coalesce(F.col("threshold_failed_records"), F.lit(0).cast("long"))
    )
    status = F.when(F.col("failed_records") <= F.col("threshold_failed_records"), F.lit(CHECK_PASS)).otherwise(
        F.lit(CHECK_FAIL)
    )
    return judged.withColumn("status", status)


def completion_gate(runs: DataFrame) -> DataFrame:
    """One failing ``pipeline_completed`` check per run whose status is exactly ``FAILED``."""
    return runs.where(F.col("status") == RUN_FAILED).select(
        F.concat(F.col("run_id"), F.lit("_" + GATE_CHECK)).alias("check_id"),
        "run_id",
        F.lit(GATE_CHECK).alias("check_name"),
        F.lit(CHECK_FAIL).alias("status"),
        F.lit(1).cast("long").alias("failed_records"),
        F.lit(0).cast("long").alias("threshold_failed_records"),
        F.col("completed_at").alias("checked_at"),
    )


def quality_ledger(
    runs: DataFrame,
    extract: DataFrame,
    loads: DataFrame,
    registry: DataFrame,
    rules: DataFrame,
    accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
) -> DataFrame:
    """The ``data_quality_checks`` table: verdicts of every non-failed run plus the gate rows of failed runs."""
    verdicts = check_verdict(run_measurements(runs, extract, loads, registry, rules, accepted), rules)
    measured = verdicts.select(
        F.concat(F.col("run_id"), F.lit("_"), F.col("check_name")).alias("check_id"),
        "run_id",
        "check_name",
        "status",
        "failed_records",
        "threshold_failed_records",
        F.col("completed_at").alias("checked_at"),
    )
    return measured.unionByName(completion_gate(runs)).select(*CHECK_COLUMNS)


def check_failure_rates(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per business date and check: checks, failures, failure rate and failed records."""
    dated = checks.join(runs.select("run_id", "business_date"), "run_id")
    total = F.count(F.lit(1))
    failed = count_where(F.col("status") == CHECK_FAIL)
    return dated.groupBy("business_date", "check_name").agg(
        total.alias("checks"),
        failed.alias("failed"),
        ratio_half_up(failed * 100, total).alias("fail_rate"),
        F.sum("failed_records").cast("long").alias("failed_records_total"),
    )


def reported_vs_loaded_rows(runs: DataFrame, extract: DataFrame, loads: DataFrame) -> DataFrame:
    """Loader runs whose reported read/write counts differ from the rows actually extracted and loaded."""
    extracted = _group_counts(extract, ["run_id"], "extract_rows")
    loaded = _group_counts(loads, ["run_id"], "loaded_rows")
    joined = (
        runs.select("run_id", "job_id", "business_date", "status", "rows_read", "rows_written")
        .join(extracted, "run_id")
        .join(loaded, "run_id", "left")
        .withColumn("loaded_rows", F.coalesce(F.col("loaded_rows"), F.lit(0).cast("long")))
    )
    differs = (F.col("rows_read") != F.col("extract_rows")) | (F.col("rows_written") != F.col("loaded_rows"))
    return joined.where(differs).select(
        "run_id", "job_id", "business_date", "status", "rows_read", "extract_rows", "rows_written", "loaded_rows"
    )


def load_violation_rows(
    loads: DataFrame,
    registry: DataFrame,
    accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
) -> DataFrame:
    """One row per loaded row and per rule it breaks, for repair upstream.

    Reasons: ``null_key``, ``duplicate_key`` (every occurrence of a key seen
    more than once in its run), ``status_not_accepted``, ``unknown_provider``.
    The repeated keys and the unknown providers are first reduced to small
    distinct sets and joined back; a busy provider's rows are spread over several tasks.
    """
    repeated = (
        loads.where(F.col("booking_id").isNotNull())
        .groupBy("run_id", "booking_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("run_id", "booking_id", F.lit(True).alias("_repeated"))
    )
    flagged = flag_unknown_keys(loads, registry, "provider_id").join(repeated, ["run_id", "booking_id"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("booking_id").isNull(), F.lit("null_key")),
            F.when(F.col("_repeated"), F.lit("duplicate_key")),
            F.when(not_accepted("booking_status", accepted), F.lit("status_not_accepted")),
            F.when(F.col("_unknown"), F.lit("unknown_provider")),
        )
    )
    return flagged.select(
        "run_id", "booking_id", "provider_id", "booking_status", "loaded_at", F.explode(reasons).alias("reason")
    )


def provider_load_quality(
    loads: DataFrame,
    registry: DataFrame,
    accepted: Sequence[str] = ACCEPTED_BOOKING_STATUSES,
) -> DataFrame:
    """Per provider and load date: loaded rows and rows breaking each row-level load rule.

    Shows a bad upstream provider even when its rows are spread thinly over
    many runs.  A busy provider is reduced map-side by the grouping; its rows
    are spread over several tasks where they meet the unknown providers.
    """
    flagged = flag_unknown_keys(loads, registry, "provider_id")
    return flagged.groupBy("provider_id", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_distinct("run_id").alias("runs"),
        count_where(F.col("booking_id").isNull()).alias("null_keys"),
        count_where(not_accepted("booking_status", accepted)).alias("status_not_accepted"),
        count_where(F.coalesce(F.col("_unknown"), F.lit(False))).alias("unknown_provider_rows"),
        count_where(F.col("amount") < 0).alias("negative_amounts"),
    )


def check_rule_drift(checks: DataFrame, runs: DataFrame, trailing_days: int = 28, factor: float = 2.0) -> DataFrame:
    """Checks whose daily failure rate rises well above their trailing rate: an early alarm for a rule going bad.

    Per check and business date: checks, failures, the day's failure rate, and
    the failure rate over the previous ``trailing_days`` days (by calendar
    range, not row count).  ``drifting`` is true when the day's rate exceeds
    ``factor`` times the trailing rate, and false when there is no trailing rate.
    The trailing sums are windows over each check's daily rows.
    """
    daily = (
        checks.join(runs.select("run_id", "business_date"), "run_id")
        .groupBy("check_name", "business_date")
        .agg(F.count(F.lit(1)).alias("checks"), count_where(F.col("status") == CHECK_FAIL).alias("failed"))
    )
    day_number = F.datediff(F.col("business_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("check_name").orderBy(day_number).rangeBetween(-trailing_days, -1)
    with_trailing = daily.select(
        "*",
        F.sum("checks").over(trailing).alias("trailing_checks"),
        F.sum("failed").over(trailing).alias("trailing_failed"),
    )
    rate = ratio_half_up(F.col("failed") * 100, F.col("checks"))
    trailing_rate = ratio_half_up(F.col("trailing_failed") * 100, F.col("trailing_checks"))
    return with_trailing.select(
        "check_name",
        "business_date",
        "checks",
        "failed",
        rate.alias("fail_rate"),
        trailing_rate.alias("trailing_fail_rate"),
        F.coalesce(rate > trailing_rate * factor, F.lit(False)).alias("drifting"),
    )
