"""Per-watchlist views of the analytics: every list answered at once.

Watchlist entries are joined to per-ticker results on the ticker; the join is
left to adaptive execution, which broadcasts whichever side measures small at
run time and otherwise shuffles both on the ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barkeep.operators.correlation import rolling_correlation
from barkeep.operators.filters import on_watchlist
from barkeep.operators.indicators import daily_returns
from barkeep.plans import questions
from barkeep.sources.watchlists import list_pairs, normalize_watchlists, watched_tickers, watchlist_pairs


def watchlist_dashboard(prices: DataFrame, watchlists: DataFrame, as_of) -> DataFrame:
    """Each list entry with its ticker's latest indicator snapshot.

    Entries whose ticker has no bars keep their row with NULL metrics.
    """
    snap = questions.indicator_snapshot(prices, as_of)
    entries = normalize_watchlists(watchlists)
    return entries.join(snap, on="ticker", how="left").select(
        "watchlist_id", "ticker", "date", "close", "daily_return", "sma_20",
        "vol_20", "drawdown", "max_drawdown")


def best_performer_per_watchlist_ytd(prices: DataFrame, watchlists: DataFrame, as_of) -> DataFrame:
    """Per list, the ticker with the greatest year-to-date summed return."""
    ytd = questions.ytd_returns(prices, as_of)
    cand = normalize_watchlists(watchlists).join(ytd, on="ticker", how="inner")
    # Greatest return first, NULLs last, then the smallest ticker: the least
    # (is NULL, -return, ticker) triple.
    best = cand.groupBy("watchlist_id").agg(F.min_by(
        F.struct("ticker", "ytd_return"),
        F.struct(F.col("ytd_return").isNull(), -F.col("ytd_return"), F.col("ticker"))
    ).alias("_c"))
    return best.select("watchlist_id", "_c.ticker", "_c.ytd_return")


def watchlist_month_performance(prices: DataFrame, watchlists: DataFrame, as_of) -> DataFrame:
    """Month-to-date performance of each list's tickers, side by side."""
    perf = questions.compare_performance(prices, as_of)
    return normalize_watchlists(watchlists).join(perf, on="ticker", how="inner").select(
        "watchlist_id", "ticker", "first_close", "last_close", "period_return",
        "compound_return")


def watchlist_correlation(prices: DataFrame, watchlists: DataFrame, n: int = 60) -> DataFrame:
    """Rolling return correlation for ticker pairs that share a watchlist.

    Bars of tickers on no list are dropped before any window.
    """
    listed = on_watchlist(prices, watched_tickers(watchlists))
    return rolling_correlation(listed, n, pairs=watchlist_pairs(watchlists))


def watchlist_correlation_snapshot(prices: DataFrame, watchlists: DataFrame, as_of,
                                   n: int = 60) -> DataFrame:
    """Per list and pair, the latest rolling correlation dated up to ``as_of``.

    Bars after ``as_of`` are dropped before any window (all windows look
    backward). Correlations are computed once per distinct pair, reduced to
    each pair's latest row, and only then fanned out to the lists that hold
    the pair.
    """
    from barkeep.operators.filters import up_to

    col = f"correlation_{n}d"
    corr = watchlist_correlation(up_to(prices, as_of), watchlists, n)
    latest = corr.groupBy("ticker1", "ticker2").agg(
        F.max_by(F.struct("date", col), F.col("date")).alias("_l"))
    latest = latest.select("ticker1", "ticker2", "_l.date", f"_l.{col}")
    return list_pairs(watchlists).join(latest, on=["ticker1", "ticker2"], how="inner").select(
        "watchlist_id", "ticker1", "ticker2", "date", col)


__all__ = [
    "watchlist_dashboard", "best_performer_per_watchlist_ytd",
    "watchlist_month_performance", "watchlist_correlation",
    "watchlist_correlation_snapshot",
]


def watchlist_returns(prices: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Each list as one equally weighted basket: its return per day, and their sum so far.

    A day counts the members that have a return on it. Lists with the same
    members are one basket, which is computed once under its smallest list id.
    Returns meet baskets by ticker and year, so that a ticker on very many lists
    is spread over as many tasks as it has years.
    """
    members = normalize_watchlists(watchlists).groupBy("watchlist_id").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers"))
    baskets = members.groupBy("tickers").agg(F.min("watchlist_id").alias("basket"))
    returns = on_watchlist(daily_returns(prices), watched_tickers(watchlists)).where(
        F.col("daily_return").isNotNull()).select("ticker", F.year("date").alias("year"), "date", "daily_return")
    years = returns.select("ticker", "year").distinct()
    per_day = (baskets.select("basket", F.explode("tickers").alias("ticker")).join(years, "ticker")
               .join(returns, ["ticker", "year"]).groupBy("basket", "date")
               .agg(F.count("*").alias("members"), F.avg("daily_return").alias("basket_return")))
    so_far = Window.partitionBy("basket").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.withColumn("total_return", F.sum("basket_return").over(so_far))
    lists = members.join(baskets, "tickers").select("watchlist_id", "basket")
    return lists.join(totals, "basket").select("watchlist_id", "date", "members", "basket_return", "total_return")
