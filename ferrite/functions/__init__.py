"""Column expressions shared by the operators.

All of them are built from Spark's JVM-side functions, so they stay inside
whole-stage code generation and work the same on batch and streaming frames.
"""

from ferrite.functions.numbers import digits_to_int
from ferrite.functions.text import split_literal, strip_ws
from ferrite.functions.time import (
    parse_clf_time,
    parse_iso_time,
    parse_ymd_hms,
    utc_day,
    utc_hour,
    utc_hour_start,
    utc_minute,
    wall_clock_as_utc,
)

__all__ = [
    "digits_to_int",
    "parse_clf_time",
    "parse_iso_time",
    "parse_ymd_hms",
    "split_literal",
    "strip_ws",
    "utc_day",
    "utc_hour",
    "utc_hour_start",
    "utc_minute",
    "wall_clock_as_utc",
]
