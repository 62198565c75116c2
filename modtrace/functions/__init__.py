"""Column expressions shared by the operators: cleaning, parsing, rendering, time windows."""

from .numbers import default_zero, integer_sign, is_malformed, parse_strict, parse_strict_or_fail
from .periods import (previous_day, production_lookback, shift, start_of_day,
                      text_between_open, text_in, timestamp_in, ts_literal)
from .render import as_text, is_scalar
from .text import COB_RECODE, clean_text, is_null_token, recode, trim_controls

__all__ = [
    "COB_RECODE", "as_text", "clean_text", "default_zero", "integer_sign", "is_malformed",
    "is_null_token", "is_scalar", "parse_strict", "parse_strict_or_fail", "previous_day",
    "production_lookback", "recode", "shift", "start_of_day",
    "text_between_open", "text_in", "timestamp_in", "trim_controls",
    "ts_literal",
]
