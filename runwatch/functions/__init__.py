"""Column expressions and constants shared by the operators."""

from runwatch.functions.columns import (
    ACCEPTED_BOOKING_STATUSES,
    CHECK_ACCEPTED_VALUES,
    CHECK_FAIL,
    CHECK_FOREIGN_KEY,
    CHECK_KEY_NOT_NULL,
    CHECK_KEY_UNIQUE,
    CHECK_NAMES,
    CHECK_PASS,
    CHECK_ROW_COUNT,
    DEFAULT_RECOMMENDATION,
    GATE_CHECK,
    RUN_FAILED,
    RUN_RUNNING,
    RUN_SUCCESS,
    clean_label,
    count_where,
    derived_run_id,
    ratio_half_up,
    seconds_between,
    sla_breached,
    timestamp_plus_seconds,
)

__all__ = [
    "ACCEPTED_BOOKING_STATUSES",
    "CHECK_ACCEPTED_VALUES",
    "CHECK_FAIL",
    "CHECK_FOREIGN_KEY",
    "CHECK_KEY_NOT_NULL",
    "CHECK_KEY_UNIQUE",
    "CHECK_NAMES",
    "CHECK_PASS",
    "CHECK_ROW_COUNT",
    "DEFAULT_RECOMMENDATION",
    "GATE_CHECK",
    "RUN_FAILED",
    "RUN_RUNNING",
    "RUN_SUCCESS",
    "clean_label",
    "count_where",
    "derived_run_id",
    "ratio_half_up",
    "seconds_between",
    "sla_breached",
    "timestamp_plus_seconds",
]
