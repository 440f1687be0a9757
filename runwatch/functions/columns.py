"""Column expressions used across the library.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run statuses that the monitoring tables compare against (exact, case-sensitive).
RUN_SUCCESS = "SUCCESS"
RUN_FAILED = "FAILED"
RUN_RUNNING = "RUNNING"

# Outcomes of a data-quality check.
CHECK_PASS = "PASS"
CHECK_FAIL = "FAIL"

# Names of the five load checks, in their usual order, and of the completion gate.
CHECK_KEY_NOT_NULL = "primary_key_not_null"
CHECK_KEY_UNIQUE = "primary_key_unique"
CHECK_ACCEPTED_VALUES = "accepted_status_values"
CHECK_ROW_COUNT = "source_to_target_row_count"
CHECK_FOREIGN_KEY = "foreign_key_relationships"
CHECK_NAMES = (
    CHECK_KEY_NOT_NULL,
    CHECK_KEY_UNIQUE,
    CHECK_ACCEPTED_VALUES,
    CHECK_ROW_COUNT,
    CHECK_FOREIGN_KEY,
)
GATE_CHECK = "pipeline_completed"

# Booking statuses a load may carry; anything else (other case, blanks, NULL) fails.
ACCEPTED_BOOKING_STATUSES = ("CONFIRMED", "CANCELLED", "PENDING", "COMPLETED")

# Advice for error codes the remediation playbook does not cover.
DEFAULT_RECOMMENDATION = "Review job logs and upstream dependencies."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves rounded up.

    Both inputs are non-negative integers (counts, sums of seconds).  The
    rounding is done in exact integer arithmetic,
    ``floor((2 * 10^scale * n + d) / (2 * d)) / 10^scale``, so a true tie such
    as 201 / 200 = 1.005 becomes 1.01 and never depends on how a double
    happens to represent the quotient.  NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    factor = 10**scale
    a = n * (2 * factor) + d
    b = d * 2
    quotient = (a - F.pmod(a, b)) / b
    return F.when(d > 0, quotient / F.lit(float(factor))).cast("double")


def clean_label(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case a categorical label."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def derived_run_id(run_id: Column | str, business_date: Column | str, job_id: Column | str) -> Column:
    """The given run key, or ``yyyyMMdd_<job_id>`` of the business date when it is NULL.

    ``concat`` (not ``concat_ws``) keeps the result NULL when ``job_id`` is NULL.
    """
    derived = F.concat(F.date_format(_col(business_date), "yyyyMMdd"), F.lit("_"), _col(job_id))
    return F.coalesce(_col(run_id), derived)


def sla_breached(duration_seconds: Column | str, sla_minutes: Column | str) -> Column:
    """A run breaches its SLA when it lasts strictly longer than the limit."""
    return _col(duration_seconds) > _col(sla_minutes) * 60


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (0 on empty input)."""
    return F.count(F.when(condition, F.lit(1)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (micros / 1_000_000).cast("long")


def timestamp_plus_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` shifted by a number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))
