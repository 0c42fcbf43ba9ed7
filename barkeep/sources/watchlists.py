"""Watchlists as typed: comma-separated symbols, cleaned into pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.functions.text import normalize_ticker


def clean_symbols(symbols: Column) -> Column:
    """Sorted distinct tickers of one typed list.

    Entries are split at commas, lose outer Unicode white space (tab and
    no-break space included) and are upper-cased; empty entries are dropped.
    Sorting is by code point, so pairs built from it have ticker1 < ticker2.
    """
    entries = F.transform(F.split(symbols, ","), lambda e: normalize_ticker(e))
    return F.array_sort(F.array_distinct(F.filter(entries, lambda e: e != F.lit(""))))


def normalize_watchlists(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, ticker) pairs from the typed ``symbols`` text.

    Cleaning runs inside each list's row; the final ``distinct`` only matters
    when one id is stored in several rows. NULL or empty text gives no rows;
    unknown symbols are kept.
    """
    return (watchlists
            .where(F.col("symbols").isNotNull())
            .select("watchlist_id", F.explode(clean_symbols(F.col("symbols"))).alias("ticker"))
            .distinct())


def watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Distinct tickers that appear on at least one watchlist."""
    return normalize_watchlists(watchlists).select("ticker").distinct()


def list_pairs(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, ticker1, ticker2) for every two distinct tickers of a list.

    Each ticker of a sorted list is exploded with the tickers after it, and
    those are exploded in turn, so no row ever holds all pairs of a list.
    """
    return (watchlists.where(F.col("symbols").isNotNull())
            .select("watchlist_id", clean_symbols(F.col("symbols")).alias("_t"))
            .select("watchlist_id", "_t", F.posexplode("_t").alias("_i", "ticker1"))
            .select("watchlist_id", "ticker1",
                    F.explode(F.slice("_t", F.col("_i") + 2, F.size("_t"))).alias("ticker2"))
            .distinct())


def watchlist_pairs(watchlists: DataFrame) -> DataFrame:
    """Distinct ticker pairs that share at least one watchlist."""
    return list_pairs(watchlists).select("ticker1", "ticker2").distinct()
