"""Date-range, weekday, ticker and watchlist filters over bars.

Every date filter also carries an equivalent predicate on the ``year``
partition column, so a scan of a year-partitioned table prunes directories
(Spark does not infer a partition predicate from a filter on ``date``), and a
Parquet scan receives both as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _date_range(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    cond = F.col("date").between(F.lit(start), F.lit(end))
    if "year" in df.columns:
        cond = cond & F.col("year").between(start.year, end.year)
    return df.where(cond)


def between_dates(df: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end."""
    return _date_range(df, as_date(start), as_date(end))


def last_n_days(df: DataFrame, as_of, days: int) -> DataFrame:
    """Rows dated from ``as_of`` minus ``days`` days through ``as_of``.

    The range holds days + 1 calendar days; bars after ``as_of`` are excluded
    so past runs are reproducible.
    """
    end = as_date(as_of)
    return _date_range(df, end - dt.timedelta(days=days), end)


def year_to_date(df: DataFrame, as_of) -> DataFrame:
    """Rows from 1 January of ``as_of``'s year through ``as_of``."""
    end = as_date(as_of)
    return _date_range(df, dt.date(end.year, 1, 1), end)


def month_to_date(df: DataFrame, as_of) -> DataFrame:
    """Rows from the first day of ``as_of``'s month through ``as_of``."""
    end = as_date(as_of)
    return _date_range(df, end.replace(day=1), end)


def one_month_back(as_of) -> dt.date:
    """``as_of`` moved back one calendar month, the day clamped to month end."""
    end = as_date(as_of)
    year, month = (end.year, end.month - 1) if end.month > 1 else (end.year - 1, 12)
    first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month, min(end.day, last_day))


def past_month(df: DataFrame, as_of) -> DataFrame:
    """Rows from one calendar month before ``as_of`` through ``as_of``."""
    return _date_range(df, one_month_back(as_of), as_date(as_of))


def previous_week_bounds(as_of) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week before the one holding ``as_of``."""
    end = as_date(as_of)
    this_monday = end - dt.timedelta(days=end.weekday())
    monday = this_monday - dt.timedelta(days=7)
    return monday, monday + dt.timedelta(days=6)


def up_to(df: DataFrame, as_of) -> DataFrame:
    """Rows dated on or before ``as_of``.

    Every window here looks backward (lag, trailing frames, running values),
    so dropping later rows first never changes a kept row's indicator, and
    the filter then reaches the scan. Catalyst cannot infer this itself: it
    does not push a filter on the ordering column below a window.
    """
    end = as_date(as_of)
    cond = F.col("date") <= F.lit(end)
    if "year" in df.columns:
        cond = cond & (F.col("year") <= end.year)
    return df.where(cond)


def select_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Case-sensitive equality on ticker, a partition column of stored tables."""
    return df.where(F.col("ticker") == F.lit(ticker))


def on_watchlist(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker equals a ticker of ``tickers`` exactly.

    A left semi join: each row appears once however many lists hold its
    ticker. No broadcast hint is given; adaptive execution broadcasts the
    ticker list only when its measured size is under the broadcast threshold
    and otherwise keeps a shuffle join.
    """
    keys = tickers.select("ticker").where(F.col("ticker").isNotNull())
    return df.join(keys, on="ticker", how="left_semi").select(*df.columns)
