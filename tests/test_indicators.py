"""Indicators on small made-up closes with hand-checked values."""

from __future__ import annotations

import datetime as dt

import pytest

from barkeep.operators import indicators
from barkeep.plans import questions
from barkeep.schema import PRICES_SCHEMA

D0 = dt.date(2024, 1, 8)

# Made-up closes on consecutive days: A is the main case, B mirrors A's returns,
# C is constant, Z has a zero-filled close.
SERIES = {
    "A": [100, 110, 99, 99, 118.8],
    "B": [50, 45, 49.5, 49.5, 39.6],
    "C": [10, 10, 10, 10, 10],
    "Z": [10, 0, 5],
}


def _f(v):
    return None if v is None else float(v)


def _bars(spark, series, extra=()):
    rows = []
    for t, closes in series.items():
        for i, c in enumerate(closes):
            d = D0 + dt.timedelta(days=i)
            rows.append((d, _f(c), _f(c), _f(c), _f(c), 1, _f(c), t, d.year, d.month, d.day))
    rows += [(r[0], *map(_f, r[1:5]), r[5], _f(r[6]), *r[7:]) for r in extra]
    return spark.createDataFrame(rows, PRICES_SCHEMA)


@pytest.fixture(scope="module")
def prices(spark):
    return _bars(spark, SERIES)


def _by_date(df, ticker):
    return {r.date: r for r in df.where(f"ticker = '{ticker}'").collect()}


def test_returns(prices):
    r = _by_date(indicators.daily_returns(prices), "A")
    assert D0 not in r
    assert [round(r[D0 + dt.timedelta(days=i)].daily_return, 6) for i in range(1, 5)] == [0.1, -0.1, 0.0, 0.2]
    z = _by_date(indicators.daily_returns(prices), "Z")
    assert z[D0 + dt.timedelta(days=1)].daily_return == -1.0
    assert z[D0 + dt.timedelta(days=2)].daily_return is None


def test_moving_averages(prices):
    s = _by_date(indicators.moving_averages(prices), "A")
    assert [round(s[D0 + dt.timedelta(days=i)].sma_7, 6) for i in range(5)] == [100, 105, 103, 102, 105.36]
    assert s[D0].sma_20 == 100


def test_volatility(prices):
    v = _by_date(indicators.rolling_volatility(prices), "A")
    vals = [v[D0 + dt.timedelta(days=i)].vol_20 for i in range(1, 5)]
    assert vals[0] is None
    assert [round(x, 6) for x in vals[1:]] == [0.141421, 0.1, 0.129099]
    c = _by_date(indicators.rolling_volatility(prices), "C")
    assert c[D0 + dt.timedelta(days=4)].vol_20 == 0.0


def test_drawdown(prices):
    d = _by_date(indicators.drawdown(prices), "A")
    assert [d[D0 + dt.timedelta(days=i)].peak for i in range(5)] == [100, 110, 110, 110, 118.8]
    assert [round(d[D0 + dt.timedelta(days=i)].max_drawdown, 6) for i in range(5)] == [0, 0, -0.1, -0.1, -0.1]
    assert d[D0 + dt.timedelta(days=4)].drawdown == 0.0


def test_summed_not_compounded(prices):
    ytd = {r.ticker: r.ytd_return for r in questions.ytd_returns(prices, "2024-01-31").collect()}
    assert round(ytd["A"], 6) == 0.2 and round(ytd["B"], 6) == -0.2
    assert ytd["C"] == 0 and ytd["Z"] == -1
    comp = {r.ticker: r for r in questions.compare_performance(prices, "2024-01-31").collect()}
    assert round(comp["A"].compound_return, 6) == 0.188


def test_filter_before_averaging(prices):
    s = questions.recent_sma(prices, D0 + dt.timedelta(days=4), days=2)
    got = [round(r.sma_7, 6) for r in s.where("ticker = 'A'").orderBy("date").collect()]
    assert got == [99, 99, 105.6]
    full = questions.long_sma(prices, D0 + dt.timedelta(days=4), n=7, days=2)
    assert [round(r.sma_20 if "sma_20" in r else r.sma_7, 6)
            for r in full.where("ticker = 'A'").orderBy("date").collect()] == [103, 102, 105.36]


def test_duplicate_rows_count_once(spark):
    dup = _bars(spark, {"A": [100, 110, 99]},
                extra=[(D0, 100, 100, 100, 100.0, 1, 100, "A", 2024, 1, 8)])
    r = indicators.daily_returns(dup).collect()
    assert len(r) == 2
