"""Column expressions shared by the operators: text splitting, number
parsing, id shapes, time periods and row keys. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from clicklens.functions.keys import row_key, suffix_of
from clicklens.functions.text import digits_exactly, parse_int, parse_long
from clicklens.functions.time import (
    DAY_MS,
    HALF_DAY_MS,
    HOUR_MS,
    ms_to_timestamp,
    period_start,
    time_between,
    timestamp_to_ms,
    utc_date,
    utc_floor,
    zone_day_start,
    zone_half_start,
)

__all__ = [
    "DAY_MS",
    "HALF_DAY_MS",
    "HOUR_MS",
    "digits_exactly",
    "ms_to_timestamp",
    "parse_int",
    "parse_long",
    "period_start",
    "row_key",
    "suffix_of",
    "time_between",
    "timestamp_to_ms",
    "utc_date",
    "utc_floor",
    "zone_day_start",
    "zone_half_start",
]
