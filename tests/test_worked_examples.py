"""Questions and monitors against rows worked out by hand, on made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from barkeep.plans import ingest, quality, questions, watchlists
from barkeep.schema import PAYLOADS_SCHEMA, PRICES_SCHEMA, WATCHLISTS_SCHEMA


def bars(spark, rows):
    """Prices from (ticker, date, close)."""
    days = [(t, dt.date.fromisoformat(d), c) for t, d, c in rows]
    return spark.createDataFrame([(d, c, c, c, c, 1, c, t, d.year, d.month, d.day) for t, d, c in days], PRICES_SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_previous_close_is_strictly_before_the_day(spark):
    prices = bars(spark, [("AA", "2026-06-29", 5.0), ("AA", "2026-06-30", 9.0), ("BB", "2025-12-31", 2.0),
                          ("CC", "2026-06-26", 1.0), ("CC", "2026-06-29", None), ("DD", "2026-06-30", 1.0)])
    assert rows_of(questions.previous_close(prices, "2026-06-30")) == [
        ("AA", dt.date(2026, 6, 29), 5.0), ("BB", dt.date(2025, 12, 31), 2.0), ("CC", dt.date(2026, 6, 29), None)]


def test_best_performer_last_week_breaks_a_tie_by_ticker(spark):
    # 2026-06-30 is a Tuesday; the week before runs from the 22nd to the 28th.
    prices = bars(spark, [("BB", "2026-06-22", 10.0), ("BB", "2026-06-26", 15.0),
                          ("AA", "2026-06-22", 2.0), ("AA", "2026-06-28", 3.0),
                          ("CC", "2026-06-21", 1.0), ("CC", "2026-06-22", 9.0), ("CC", "2026-06-29", 90.0)])
    assert rows_of(questions.best_performer_last_week(prices, "2026-06-30")) == [("AA", 0.5)]


def test_landing_delay_counts_a_payload_once_and_late_only_beyond_a_day(spark):
    day = dt.datetime(2026, 6, 1, 1)

    def payload(number, fetched, hours):
        return number, "AA", "{}", fetched, fetched + dt.timedelta(hours=hours)

    payloads = spark.createDataFrame(
        [payload(1, day, 1), payload(1, day, 1), payload(2, day, 24), payload(3, day, 25),
         payload(4, day + dt.timedelta(days=1), 2)], PAYLOADS_SCHEMA)
    assert rows_of(ingest.landing_delay_daily(payloads)) == [
        (dt.date(2026, 6, 1), 3, 1, 25.0), (dt.date(2026, 6, 2), 1, 0, 2.0)]


def test_bar_quality_counts(spark):
    # Thursday, Saturday (price 0) and the next Tuesday (no close): Friday and Monday are missing.
    prices = bars(spark, [("AA", "2026-06-04", 1.0), ("AA", "2026-06-06", 0.0), ("AA", "2026-06-09", None)])
    assert rows_of(quality.bar_quality(prices)) == [
        ("AA", 3, dt.date(2026, 6, 4), dt.date(2026, 6, 9), 1, 1, 1, 2)]


def test_correlation_snapshot_ends_at_the_day(spark):
    days = ["2026-06-24", "2026-06-25", "2026-06-26", "2026-06-30", "2026-07-01"]
    closes = {"AA": [1.0, 2.0, 3.0, 6.0, 1.0], "BB": [2.0, 4.0, 6.0, 12.0, 90.0], "CC": [1.0, 1.0, 1.0, 1.0, 1.0]}
    prices = bars(spark, [(t, d, c) for t, cs in closes.items() for d, c in zip(days, cs)])
    now = dt.datetime(2026, 6, 1)
    lists = spark.createDataFrame([(1, "o", "n", "bb, AA,cc,aa", now), (2, "o", None, "BB,AA,NONE", now),
                                   (3, "o", "n", "AA", now), (4, "o", "n", None, now)], WATCHLISTS_SCHEMA)
    got = rows_of(watchlists.watchlist_correlation_snapshot(prices, lists, "2026-06-30"))
    assert [r[:4] for r in got] == [(1, "AA", "BB", dt.date(2026, 6, 30)), (2, "AA", "BB", dt.date(2026, 6, 30))]
    assert [r[4] for r in got] == pytest.approx([1.0, 1.0])
