"""Watchlist cleaning and the pairs that share a list."""

from __future__ import annotations

import datetime as dt

from barkeep.sources.watchlists import list_pairs, normalize_watchlists, watchlist_pairs

T = dt.datetime(2024, 1, 1)
SCHEMA = "watchlist_id long, owner string, name string, symbols string, updated_at timestamp"
# Made-up typed lists: tabs, no-break spaces, repeats, empty entries, NULL.
LISTS = [
    (1, "o", "Mañana", " aapl,\tMSFT , aapl,,msft,", T),
    (2, "o", None, None, T),
    (3, "o", "x", "", T),
    (4, "o", "x", "BRK B, zz", T),
    (5, "o", "x", "c,b,a", T),
]


def test_normalize(spark):
    df = spark.createDataFrame(LISTS, SCHEMA)
    got = sorted(tuple(r) for r in normalize_watchlists(df).collect())
    assert got == [(1, "AAPL"), (1, "MSFT"), (4, "BRK B"), (4, "ZZ"), (5, "A"), (5, "B"), (5, "C")]


def test_pairs(spark):
    df = spark.createDataFrame(LISTS, SCHEMA)
    got = sorted(tuple(r) for r in list_pairs(df).collect())
    assert got == [(1, "AAPL", "MSFT"), (4, "BRK B", "ZZ"), (5, "A", "B"), (5, "A", "C"), (5, "B", "C")]
    assert watchlist_pairs(df).count() == 5
