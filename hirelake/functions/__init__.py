"""Column expressions used by the jobs; all are built-in Spark functions."""

from hirelake.functions.missing import is_missing
from hirelake.functions.keys import integer_value, is_decimal_text
from hirelake.functions.text import truncate_bytes, truncate_chars
from hirelake.functions.times import parse_time_text, whole_second_text

__all__ = [
    "is_missing",
    "integer_value",
    "is_decimal_text",
    "parse_time_text",
    "whole_second_text",
    "truncate_bytes",
    "truncate_chars",
]
