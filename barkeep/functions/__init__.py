"""Column expressions shared by the loaders and analytics.

All are built-in Spark SQL expressions, so they run inside whole-stage codegen
on the executors; none is a Python UDF.
"""

from barkeep.functions.text import strip_ws, normalize_ticker, is_blank
from barkeep.functions.dates import parse_ymd_date, is_ymd_text, fetch_day
from barkeep.functions.numbers import (
    parse_decimal, parse_whole, is_decimal_text, is_whole_text, simple_return, ratio_change,
)

__all__ = [
    "strip_ws", "normalize_ticker", "is_blank",
    "parse_ymd_date", "is_ymd_text", "fetch_day",
    "parse_decimal", "parse_whole", "is_decimal_text", "is_whole_text",
    "simple_return", "ratio_change",
]
