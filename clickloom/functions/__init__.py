"""Column expressions shared by the operators."""

from clickloom.functions.text import (
    count_words,
    normalized_type,
    split_words,
    strip_control,
)
from clickloom.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    ms_to_ts,
    sliding_starts_ms,
    ts_to_ms,
    ts_to_us,
    utc_date,
    window_start_ms,
    window_start_us,
)

__all__ = [
    "DAY",
    "HOUR",
    "MINUTE",
    "SECOND",
    "count_words",
    "ms_to_ts",
    "normalized_type",
    "sliding_starts_ms",
    "split_words",
    "strip_control",
    "ts_to_ms",
    "ts_to_us",
    "utc_date",
    "window_start_ms",
    "window_start_us",
]
