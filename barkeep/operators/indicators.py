"""Per-ticker windowed indicators over daily bars.

All windows are partitioned by ticker and ordered by date, and frames count
rows (bars), not calendar days; gaps are not filled. Because (ticker, date) is
unique, the rows of one window partition are bounded by the number of days in
the ticker's history (a few thousand bars per decade), however large the
table grows, so a hot ticker never holds an unbounded group.

Indicators that share the ``(ticker) ORDER BY date`` specification are
computed side by side, so Spark plans them with one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.numbers import simple_return

def by_ticker():
    """Rows of one ticker in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def to_date():
    """Frame of every row of the ticker up to and including the current one."""
    return by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(n: int):
    """Frame of the current row and the ``n - 1`` rows before it."""
    return by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def unique_bars(prices: DataFrame) -> DataFrame:
    """One bar per (ticker, date), clustered by ticker.

    Rows that share (ticker, date) are copies, so any one of them stands for
    the key. Hash-partitioning by ticker first lets the de-duplication and the
    per-ticker windows that follow share one shuffle.
    """
    return prices.repartition("ticker").dropDuplicates(["ticker", "date"])


def _returns_columns(df: DataFrame) -> DataFrame:
    prev = F.lag("close").over(by_ticker())
    return (df.withColumn("prev_close", prev)
              .withColumn("daily_return", simple_return(F.col("close"), F.col("prev_close"))))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return of each bar against the ticker's previous bar, over all history.

    Rows without a previous close (each ticker's first bar and any bar after a
    NULL close) are dropped; a NULL close or a zero previous close gives a NULL
    return and the row is kept.
    """
    df = _returns_columns(unique_bars(prices).select("ticker", "date", "close"))
    return (df.where(F.col("prev_close").isNotNull())
              .select("ticker", "date", "close", "prev_close", "daily_return"))


def moving_average(col: str, n: int) -> Column:
    """Mean of the non-NULL values over the row and its ``n - 1`` predecessors.

    Partial frames count, so a ticker's first value is its first close.
    """
    return F.avg(col).over(trailing(n))


def moving_averages(prices: DataFrame, sizes=(7, 20)) -> DataFrame:
    """Simple moving averages of close per ticker, one column per frame size."""
    df = unique_bars(prices).select("ticker", "date", "close")
    for n in sizes:
        df = df.withColumn(f"sma_{n}", moving_average("close", n))
    return df


def rolling_volatility(prices: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` daily returns, not annualised.

    Frames count rows of ``daily_returns``; NULL while fewer than two values
    are non-NULL, 0 for a constant series.
    """
    returns = daily_returns(prices)
    return returns.select(
        "ticker", "date", "close",
        F.stddev_samp("daily_return").over(trailing(n)).alias(f"vol_{n}"))


def running_peak(prices: DataFrame) -> DataFrame:
    """Highest non-NULL close so far for each bar."""
    return unique_bars(prices).select(
        "ticker", "date", "close", F.max("close").over(to_date()).alias("peak"))


def _drawdown_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("peak", F.max("close").over(to_date()))
              .withColumn("drawdown", F.try_divide(F.col("close") - F.col("peak"), F.col("peak")))
              .withColumn("max_drawdown", F.min("drawdown").over(to_date())))


def drawdown(prices: DataFrame) -> DataFrame:
    """Fractional drawdown from the running peak and its running minimum."""
    df = unique_bars(prices).select("ticker", "date", "close")
    return _drawdown_columns(df).select(
        "ticker", "date", "close", "peak", "drawdown", "max_drawdown")


def max_drawdown_by_ticker(prices: DataFrame) -> DataFrame:
    """Worst drawdown over each ticker's whole history (NULL when undefined)."""
    dd = drawdown(prices)
    return dd.groupBy("ticker").agg(F.min("drawdown").alias("max_drawdown"))


def all_indicators(prices: DataFrame) -> DataFrame:
    """Every per-ticker indicator for every bar, in one pass over the table.

    ``prev_close``, ``daily_return`` and ``vol_20`` are NULL where the bar has
    no return row (no previous close). ``vol_20`` counts return rows only, so
    it is computed over the rows that have a previous close, in a second
    window partitioned by ticker and the presence of a return; both windows
    share the shuffle by ticker.
    """
    df = unique_bars(prices).select("ticker", "date", "close")
    df = _returns_columns(df)
    df = df.withColumn("sma_7", moving_average("close", 7))
    df = df.withColumn("sma_20", moving_average("close", 20))
    df = _drawdown_columns(df)
    has_return = F.col("prev_close").isNotNull()
    by_presence = (Window.partitionBy("ticker", has_return.alias("has_return"))
                   .orderBy("date").rowsBetween(-19, Window.currentRow))
    vol = F.stddev_samp("daily_return").over(by_presence)
    df = df.withColumn("vol_20", F.when(has_return, vol))
    df = df.withColumn("daily_return", F.when(has_return, F.col("daily_return")))
    return df.select("ticker", "date", "close", "prev_close", "daily_return",
                     "sma_7", "sma_20", "vol_20", "peak", "drawdown", "max_drawdown")


def latest_per_ticker(df: DataFrame, order_col: str = "date") -> DataFrame:
    """The row with the greatest ``order_col`` of each ticker.

    A grouped ``max_by`` over a struct of the row: aggregated partially on the
    map side, so a hot ticker collapses before the shuffle.
    """
    others = [c for c in df.columns if c != "ticker"]
    picked = df.groupBy("ticker").agg(
        F.max_by(F.struct(*others), F.col(order_col)).alias("_row"))
    return picked.select("ticker", *[F.col(f"_row.{c}").alias(c) for c in others])
