"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from .calendar import completed_years, date_text, month_start
from .numeric import round_half_up, safe_ratio
from .parsing import (ISO_TIME_PATTERN, parse_bool_strict, parse_date_strict,
                      parse_int_strict, parse_iso_wallclock)
from .text import book_key, normalize_title, plain_decimal, WHITESPACE

__all__ = [
    "ISO_TIME_PATTERN", "WHITESPACE", "book_key", "completed_years", "date_text",
    "month_start", "normalize_title", "parse_bool_strict", "parse_date_strict",
    "parse_int_strict", "parse_iso_wallclock", "plain_decimal", "round_half_up",
    "safe_ratio",
]
