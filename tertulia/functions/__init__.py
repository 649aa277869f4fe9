"""Shared column expressions: missing-value tests, stripping, time parsing, rounding."""

from tertulia.functions.text import (
    PY_WHITESPACE,
    is_missing_id,
    is_missing_text,
    py_strip,
)
from tertulia.functions.numeric import half_up, pct, ratio
from tertulia.functions.timeparse import parse_time, utc_date, utc_hour

__all__ = [
    "PY_WHITESPACE",
    "is_missing_id",
    "is_missing_text",
    "py_strip",
    "half_up",
    "pct",
    "ratio",
    "parse_time",
    "utc_date",
    "utc_hour",
]
