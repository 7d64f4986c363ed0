"""Column expressions shared by the operators."""

from chamberflow.functions.columns import (
    CHAMBER,
    MEASURE_COLUMNS,
    READING_COLUMNS,
    STATUS,
    TS,
    epoch_micros,
    is_active,
    is_active_flag,
    micros_to_seconds,
    nan_to_null,
    order_key,
    seconds_between,
    session_key,
    shift_seconds,
    status_order,
    time_bucket,
    truncate_time,
    whole_seconds_between,
)

__all__ = [
    "CHAMBER",
    "MEASURE_COLUMNS",
    "READING_COLUMNS",
    "STATUS",
    "TS",
    "epoch_micros",
    "is_active",
    "is_active_flag",
    "micros_to_seconds",
    "nan_to_null",
    "order_key",
    "seconds_between",
    "session_key",
    "shift_seconds",
    "status_order",
    "time_bucket",
    "truncate_time",
    "whole_seconds_between",
]
