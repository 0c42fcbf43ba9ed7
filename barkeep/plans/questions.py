"""Named analytical questions over the price table.

Each takes the price table first and returns a DataFrame for every ticker at
once; callers narrow to one ticker with ``select_ticker`` (the filter reaches
the scan, and through the per-ticker windows, as a partition predicate).

Two kinds of range are kept apart on purpose:

* questions that *filter first* compute their windows over the kept rows
  only (averages restart, the first return in range is lost, the peak resets);
* questions over *full history* compute indicators first and only then keep
  the date range, so early rows in range still see earlier bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.functions.numbers import ratio_change, simple_return
from barkeep.operators import filters
from barkeep.operators.indicators import (
    by_ticker, to_date, all_indicators, daily_returns, max_drawdown_by_ticker,
    moving_average, unique_bars,
)


def _summed_returns(kept: DataFrame, name: str) -> DataFrame:
    """Per ticker, the sum of returns against the previous *kept* row."""
    bars = unique_bars(kept).select("ticker", "date", "close")
    r = bars.withColumn("_r", simple_return(F.col("close"), F.lag("close").over(by_ticker())))
    return r.groupBy("ticker").agg(F.sum("_r").alias(name))


def _top(df: DataFrame, value: str, k: int | None, ascending: bool = False) -> DataFrame:
    """Rank rows by ``value`` (NULLs last), ties to the smaller ticker.

    A global top-k: Spark plans it as a per-partition partial top-k followed by
    a final merge of at most k rows per partition, never a full sort.
    """
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    ranked = df.orderBy(order, F.col("ticker").asc())
    return ranked.limit(k) if k is not None else ranked


def ytd_returns(prices: DataFrame, as_of) -> DataFrame:
    """Summed (not compounded) daily return since 1 January, per ticker."""
    return _summed_returns(filters.year_to_date(prices, as_of), "ytd_return")


def best_performer_ytd(prices: DataFrame, as_of) -> DataFrame:
    """The single ticker with the highest year-to-date summed return."""
    return _top(ytd_returns(prices, as_of), "ytd_return", 1).select("ticker", "ytd_return")


def top_performers(prices: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The k best year-to-date performers, numbered from 1."""
    top = _top(ytd_returns(prices, as_of), "ytd_return", k)
    w = Window.orderBy(F.col("ytd_return").desc_nulls_last(), F.col("ticker").asc())
    return top.select(F.row_number().over(w).alias("rank"), "ticker", "ytd_return")


def worst_drawdowns_top_k(prices: DataFrame, k: int = 10) -> DataFrame:
    """The k tickers with the deepest whole-history drawdown, numbered from 1."""
    dd = max_drawdown_by_ticker(prices).where(F.col("max_drawdown").isNotNull())
    top = _top(dd, "max_drawdown", k, ascending=True)
    w = Window.orderBy(F.col("max_drawdown").asc(), F.col("ticker").asc())
    return top.select(F.row_number().over(w).alias("rank"), "ticker", "max_drawdown")


def recent_sma(prices: DataFrame, as_of, days: int = 30, n: int = 7) -> DataFrame:
    """Moving average over the last ``days`` days, filtering before averaging."""
    kept = unique_bars(filters.last_n_days(prices, as_of, days)).select("ticker", "date", "close")
    return kept.withColumn(f"sma_{n}", moving_average("close", n))


def max_drawdown_ytd(prices: DataFrame, as_of) -> DataFrame:
    """Worst drawdown since 1 January, the peak restarting at the year start."""
    kept = unique_bars(filters.year_to_date(prices, as_of)).select("ticker", "date", "close")
    peak = F.max("close").over(to_date())
    dd = kept.withColumn("_dd", F.try_divide(F.col("close") - peak, peak))
    return dd.groupBy("ticker").agg(F.min("_dd").alias("max_drawdown"))


def price_history(prices: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Closing prices of every ticker over the last ``days`` days, inclusive."""
    return filters.last_n_days(prices, as_of, days).select("ticker", "date", "close")


def previous_close(prices: DataFrame, as_of) -> DataFrame:
    """Each ticker's last bar strictly before ``as_of`` (its date and close).

    The close is taken as stored, even when NULL or 0.
    """
    day = filters.as_date(as_of)
    before = prices.where((F.col("date") < F.lit(day)) & (F.col("year") <= day.year))
    picked = before.groupBy("ticker").agg(
        F.max_by(F.struct("date", "close"), F.col("date")).alias("_last"))
    return picked.select("ticker", "_last.date", "_last.close")


def past_month_prices(prices: DataFrame, as_of) -> DataFrame:
    """Full bars of every ticker since the same day one calendar month back."""
    return filters.past_month(prices, as_of)


def long_sma(prices: DataFrame, as_of, n: int = 20, days: int = 90) -> DataFrame:
    """Moving average over full history, then shown for the last ``days`` days.

    The range filter is applied after the window so the first rows in range
    still average the bars before it; only bars after ``as_of`` are dropped
    first, since no trailing frame reaches forward.
    """
    sma = unique_bars(filters.up_to(prices, as_of)).select("ticker", "date", "close").withColumn(
        f"sma_{n}", moving_average("close", n))
    return filters.last_n_days(sma, as_of, days)


def price_trend(prices: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Closes over the last ``days`` days with the change since the first one."""
    kept = unique_bars(filters.last_n_days(prices, as_of, days)).select("ticker", "date", "close")
    first = F.first("close", ignorenulls=False).over(
        Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return kept.withColumn("change", ratio_change(F.col("close"), first))


def best_performer_last_week(prices: DataFrame, as_of) -> DataFrame:
    """Highest summed return in the previous Monday-to-Sunday week."""
    monday, sunday = filters.previous_week_bounds(as_of)
    week = filters.between_dates(prices, monday, sunday)
    return _top(_summed_returns(week, "period_return"), "period_return", 1).select(
        "ticker", "period_return")


def compare_performance(prices: DataFrame, as_of, tickers=None) -> DataFrame:
    """Month-to-date performance per ticker, summed and compounded.

    ``compound_return`` is last_close / first_close - 1 over the kept rows;
    ``period_return`` sums the returns between consecutive kept rows.
    """
    kept = filters.month_to_date(prices, as_of)
    if tickers is not None:
        kept = kept.where(F.col("ticker").isin(list(tickers)))
    bars = unique_bars(kept).select("ticker", "date", "close")
    r = bars.withColumn("_r", simple_return(F.col("close"), F.lag("close").over(by_ticker())))
    agg = r.groupBy("ticker").agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.sum("_r").alias("period_return"))
    return agg.withColumn("compound_return",
                          ratio_change(F.col("last_close"), F.col("first_close")))


def period_volatility(prices: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Sample standard deviation of full-history returns dated in the range."""
    kept = filters.last_n_days(daily_returns(filters.up_to(prices, as_of)), as_of, days)
    return kept.groupBy("ticker").agg(F.stddev_samp("daily_return").alias("volatility"))


def worst_day(prices: DataFrame) -> DataFrame:
    """Each ticker's lowest non-NULL daily return; the earliest date wins ties."""
    r = daily_returns(prices).where(F.col("daily_return").isNotNull())
    picked = r.groupBy("ticker").agg(
        F.min_by(F.struct("date", "daily_return"),
                 F.struct("daily_return", "date")).alias("_w"))
    return picked.select("ticker", "_w.date", "_w.daily_return")


def indicator_snapshot(prices: DataFrame, as_of) -> DataFrame:
    """Latest indicator values of every ticker as of a day.

    Rows after ``as_of`` are removed before the windows (they cannot affect
    earlier rows' indicators), then each ticker's latest row is kept.
    """
    ind = all_indicators(filters.up_to(prices, as_of))
    cols = ["date", "close", "daily_return", "sma_7", "sma_20", "vol_20",
            "peak", "drawdown", "max_drawdown"]
    picked = ind.groupBy("ticker").agg(
        F.max_by(F.struct(*cols), F.col("date")).alias("_s"))
    return picked.select("ticker", *[F.col(f"_s.{c}").alias(c) for c in cols])


def crossover_backtest(prices: DataFrame) -> DataFrame:
    """Would holding each ticker only while its short average is above the long one have paid?

    A bar is held if the 7-bar average stood above the 20-bar one on the bar
    before, so its own close decides nothing. Returns are summed, not
    compounded, and trading is free. One shuffle serves every window.
    """
    bars = unique_bars(prices).select(
        "ticker", "date", moving_average("close", 7).alias("short"), moving_average("close", 20).alias("long"),
        simple_return(F.col("close"), F.lag("close").over(by_ticker())).alias("gain"))
    above = F.col("short") - F.col("long") > 1e-9 * F.abs("long")
    held = bars.select("ticker", "date", "gain", F.coalesce(F.lag(above).over(by_ticker()), F.lit(False)).alias("held"))
    entered = F.col("held") & ~F.coalesce(F.lag("held").over(by_ticker()), F.lit(False))
    return held.withColumn("entered", entered).groupBy("ticker").agg(
        F.count_if("held").cast("long").alias("held_bars"), F.count_if("entered").cast("long").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("held"), F.col("gain"))), F.lit(0.0)).alias("strategy_return"),
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("hold_return"))
