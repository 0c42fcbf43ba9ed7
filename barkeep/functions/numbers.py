"""Numeric parsing and arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional surrounding spaces.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number: optional sign and digits, optional surrounding spaces.
_WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    return _c(col).rlike(_DECIMAL_TEXT)


def is_whole_text(col: Column | str) -> Column:
    return _c(col).rlike(_WHOLE_TEXT)


def parse_decimal(col: Column | str) -> Column:
    """DOUBLE from decimal text; NULL for anything else (no 'NaN' or 'inf')."""
    c = _c(col)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def parse_whole(col: Column | str) -> Column:
    """BIGINT from whole-number text; NULL for fractions or other text."""
    c = _c(col)
    return F.when(is_whole_text(c), F.trim(c).try_cast("bigint"))


def simple_return(close: Column, prev_close: Column) -> Column:
    """(close - prev_close) / prev_close; NULL when either is NULL or prev is 0."""
    return F.try_divide(close - prev_close, prev_close)


def ratio_change(new: Column, base: Column) -> Column:
    """new / base - 1; NULL when either is NULL or base is 0."""
    return F.try_divide(new, base) - F.lit(1.0)
