"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, no-break space and the like), which Spark's trim
# does not remove.
_OUTER_WS = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"
_ONLY_WS = r"^[\p{IsWhite_Space}]*$"


def strip_ws(col: Column | str) -> Column:
    """Remove outer Unicode white space, keeping inner spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_WS, "")


def normalize_ticker(col: Column | str) -> Column:
    """Ticker as the loaders key it: outer white space removed, upper-cased."""
    return F.upper(strip_ws(col))


def is_blank(col: Column | str) -> Column:
    """True for text that is empty or white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(_ONLY_WS)
