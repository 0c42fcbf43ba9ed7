"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day: four-digit year, month and day with
# optional zero padding ('2024-1-5' and '2024-01-05').
_YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def is_ymd_text(col: Column) -> Column:
    """True when the text has the year-month-day shape (not yet a valid day)."""
    return col.rlike(_YMD_TEXT)


def parse_ymd_date(col: Column | str) -> Column:
    """Parse year-month-day text into a DATE; NULL when it is not a real day.

    The shape check rejects five-digit years and surrounding text; the strict
    parser rejects impossible days such as 2024-02-30.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_ymd_text(c), F.try_to_date(c, "yyyy-M-d"))


_MICROS_PER_DAY = 86_400_000_000


def fetch_day(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))
